"""Window frames, and selection of the top N or latest rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import desc, row_number

# The largest per-key limit that Spark, by default, applies map-side before the shuffle.
MAX_MAP_SIDE_COUNT = 1000


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows for each key, with a 1-based `rank`.

    For `count` up to `MAX_MAP_SIDE_COUNT`, each map task shuffles at most `count` rows per key, regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(f"rank <= {count:d}")


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts highest on the `order` columns."""
    return top_n_per_key(rows, keys, [desc(name) for name in order], 1).drop("rank")
