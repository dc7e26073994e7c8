"""DataFrame helpers for materializing intermediate results, global row numbering and unique row keys."""

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from marketbars.operators.ordered import preceding_frame, cumulative_frame
from marketbars.sinks.folders import scratch_path

ROW_KEY = "_marketbars_row"
_COPY = "_marketbars_copy"

# `monotonically_increasing_id` stores the per-partition row number in this many low bits, below the partition id.
_ROW_BITS = 33


def save(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame by writing it to the shared scratch directory and reading it back.

    This truncates its lineage and gives Spark an accurate size for deciding whether to broadcast it. Inside a
    `marketbars.sinks.folders.scratch` block, the files are deleted when the block exits.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_numbers(df: DataFrame, output_col: str, *order: Column | str) -> DataFrame:
    """Add zero-based global row numbers in a total order, without moving all rows to a single partition.

    Rows are range-partitioned and numbered within each partition. Only the partition counts are collected.
    Range partitioning samples its input first, so `df` should be cheap to compute twice.
    """
    indexed_df = save(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0))
            ),
        ]
    )
    return indexed_df.withColumn(
        output_col, get(lit(offsets), partition_id) + col(output_col) % (1 << _ROW_BITS)
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add `ROW_KEY`, a unique, non-null integer key that increases with `doc_id` (nulls last).

    Operators work on narrow tables with this key and join the texts only once. If `doc_id` already qualifies, it is
    used directly. Other ids, such as strings, get a surrogate key computed without the texts. Only duplicate or null
    ids require a materialized copy of the input to distinguish the rows.
    """
    if docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").count():
        snapshot_df = save(docs.withColumn(_COPY, monotonically_increasing_id()))
        sort_keys = snapshot_df.select(
            "doc_id", xxhash64("text").alias("digest"), _COPY
        )
        row_keys = with_row_numbers(
            sort_keys, ROW_KEY, asc_nulls_last("doc_id"), "digest", _COPY
        )
        return snapshot_df.join(row_keys.select(_COPY, ROW_KEY), _COPY).drop(_COPY)
    if isinstance(docs.select("doc_id").schema[0].dataType, IntegralType):
        return docs.withColumn(ROW_KEY, col("doc_id").cast("bigint"))
    row_keys = with_row_numbers(docs.select(col("doc_id").alias(_COPY)), ROW_KEY, _COPY)
    return docs.join(row_keys, col("doc_id") == col(_COPY)).drop(_COPY)


def group_overlapping_spans(spans: DataFrame) -> GroupedData:
    """Group overlapping or adjacent half-open [`start`, `end`) ranges within each `ROW_KEY`."""
    doc_window = Window.partitionBy(ROW_KEY).orderBy("start", "end")
    flagged_df = spans.withColumn(
        "apart", col("start") > F.max("end").over(preceding_frame(doc_window))
    )
    return flagged_df.withColumn(
        "stretch", count_if("apart").over(cumulative_frame(doc_window))
    ).groupBy(ROW_KEY, "stretch")


def join_on_row_key(
    docs: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `annotations` to `docs` on `ROW_KEY` and drop the key. Annotation columns replace those of the same name."""
    replaced_cols = (name for name in annotations.columns if name != ROW_KEY)
    return docs.drop(*replaced_cols).join(annotations, ROW_KEY, how).drop(ROW_KEY)
