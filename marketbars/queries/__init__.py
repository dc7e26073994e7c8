"""Predefined jobs over a folder of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write output accept `out_dir`, which defaults to a new folder under `spark.checkpoint.dir`.
Each module has a companion `_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""

from datetime import date

# Jobs never read the system clock. These are the defaults for `today`: the date of the latest run with stored
# bars, and the date of the next run.
LAST_RUN_DAY = date(2025, 11, 6)
NEXT_RUN_DAY = date(2025, 11, 7)
