"""Export bars and watermarks as JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from marketbars.functions.bar_text import bar_to_json_struct, collect_json_array
from marketbars.functions.days import day_of, parse_day
from marketbars.schemas import BAR, BAR_DDL, MARKET, SERIES, SERIES_DDL, WATERMARK_KEY
from marketbars.sinks.mounted import read_folders, write_folders
from marketbars.sinks.tables import Table
from marketbars.sources.setup_files import decode_progress_files


def export_bar_arrays(bars: DataFrame, path: str) -> DataFrame:
    """Export bars partitioned by series, with one line per UTC day containing a time-ordered JSON array.

    The bars must be deduplicated to their latest version and be JSON-serializable. Reads the export back and returns
    one row per JSON object, with its array index (`position`) and non-null field count (`members`).
    """
    spark = bars.sparkSession
    partition_cols = [*MARKET, "timeframe", "ticker"]
    dated_df = bars.withColumn("day", day_of("t"))
    # An explicit partition count prevents coalescing on small inputs, where opening the many files is still slow.
    range_df = dated_df.repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *partition_cols, "day"
    )
    json_df = range_df.groupBy(*SERIES, "day").agg(
        collect_json_array(bar_to_json_struct()).alias("value")
    )
    table = Table(
        spark,
        path,
        f"{SERIES_DDL}, value string",
        split_by=partition_cols,
        file_format="text",
    )
    if root := table.folder.mounted_path:
        lines = (
            json_df.fillna("", partition_cols)
            .sortWithinPartitions(*partition_cols, "day")
            .select(*partition_cols, "value")
        )
        written_folders = table.write_with(
            lambda version: write_folders(lines, root, version, partition_cols, "txt")
        )
        exported_df = read_folders(written_folders, root).withColumnRenamed(
            "line", "value"
        )
    else:
        table.write(json_df.sortWithinPartitions(*partition_cols, "day"))
        exported_df = table.read()
    field_count_expr = " + ".join(f"int({col_name} IS NOT NULL)" for col_name in BAR)
    explode_expr = f"posexplode_outer(from_json(value, 'array<struct<{BAR_DDL}>>')) AS (position, bar)"
    return (
        exported_df.selectExpr(*SERIES, explode_expr)
        .select(*SERIES, day_of("bar.t").alias("day"), "position", "bar.*")
        .withColumn("members", expr(field_count_expr))
    )


class ProgressExport:
    """Watermark progress files, partitioned by timeframe. Each file is one JSON object mapping keys to dates."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        table_options = {
            "split_by": ["timeframe"],
            "file_format": "text",
            "max_file_rows": 1,
        }
        self._files = Table(
            spark, path, "timeframe string, value string", **table_options
        )

    def exists(self) -> bool:
        """Return whether a completed export exists at this path."""
        return self._files.exists()

    def write(self, watermarks: DataFrame, *, keys_per_file: int = 100_000) -> None:
        """Overwrite the export, hash-bucketing keys into files. The bucket count scales with the number of keys."""
        bucket_id = pmod(
            xxhash64("progress_key"), lit(watermarks.count() // keys_per_file + 1)
        )
        entries = sort_array(
            collect_list(struct("progress_key", col("last_day").cast("string")))
        )
        json_df = watermarks.groupBy("timeframe", bucket_id).agg(
            to_json(map_from_entries(entries)).alias("value")
        )
        self._files.write(json_df)

    def read(self) -> DataFrame:
        """Read the watermarks using the shared progress file decoder. A corrupt file fails the read."""
        files_df = self._files.read().selectExpr(
            "0 AS file_id", "timeframe AS path", "value AS content"
        )
        entries_expr = "IF(state = 'ok', entries, raise_error(concat('corrupt progress file for ', path)))"
        entries_df = decode_progress_files(files_df).selectExpr(
            "path AS timeframe", f"inline({entries_expr})"
        )
        return entries_df.select(
            *WATERMARK_KEY, parse_day("day_text").alias("last_day")
        )
