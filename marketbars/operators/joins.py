"""A join that stays eligible for skew handling by adaptive query execution (AQE)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_on_coarse_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `left` and `right` on non-null keys that are no finer-grained than the downstream grouping keys.

    After a plain join, Spark reuses the join's partitioning for a finer grouping to avoid a shuffle. To preserve
    that partitioning, AQE neither splits skewed partitions nor switches to a broadcast join. Joining on a single
    struct of the keys hides the partitioning from downstream operators, so both optimizations remain available.
    """
    join_key = expr(f"struct({', '.join(keys)})")
    return (
        left.withColumn("_key", join_key)
        .join(right.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )
