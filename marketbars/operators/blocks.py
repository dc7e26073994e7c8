"""Per-key window operations that stay parallel under key skew.

A window partitioned by key sends all of a key's rows to one task. These operators instead use a `block`
column that is non-decreasing in the sort order (the hour, for example). Blocks are processed independently,
and only a fixed number of rows per block is shuffled to the key's task.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    last,
    lit,
    spark_partition_id,
    struct,
)

from marketbars.operators.ordered import preceding_frame, latest, cumulative_frame
from marketbars.session import checkpoint

# Maximum rows one task should sort for a block, and a size below which a block causes no significant straggler.
MAX_BLOCK_ROWS = 5_000_000
_MIN_SKEWED_ROWS = 500_000
# Minimum expected sample size for a block at the skew threshold, and the number of blocks the sketch tracks.
_SAMPLES_PER_BLOCK = 256
_SKETCHED_BLOCKS = 100_000


class BlockStats(NamedTuple):
    """Estimated row count (`rows`) and a predicate for rows in skewed blocks (`crowded`; None without skew)."""

    rows: int
    crowded: Column | None


def detect_skewed_blocks(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_BLOCK_ROWS
) -> Column | None:
    """Return a predicate for rows in skewed blocks, or None if no block is skewed.

    A block is skewed if its row count, including duplicates, exceeds `max_rows`, or exceeds both twice the average
    rows per core and `_MIN_SKEWED_ROWS`.
    """
    return estimate_block_stats(df, keys, max_rows).crowded


def estimate_block_stats(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_BLOCK_ROWS
) -> BlockStats:
    """Estimate the row count and detect skewed blocks.

    Both take a single scan of the key columns and no shuffle: each task feeds a random sample of its rows into a
    Misra-Gries sketch, and the sketches are merged as tasks finish. Sizes are accurate to about 10%, and a block
    with under 0.003% of all rows may be missed. The estimates only affect the query plan, never the results.
    """
    block_hash = f"xxhash64({', '.join(keys)}, block)"
    fraction = min(1.0, _SAMPLES_PER_BLOCK / min(max_rows, _MIN_SKEWED_ROWS))
    obs = Observation()
    top_k = expr(
        f"to_json(approx_top_k({block_hash}, {_SKETCHED_BLOCKS}, {_SKETCHED_BLOCKS}))"
    )
    sample = df.select(*keys, "block").sample(fraction, seed=0)
    sample.observe(obs, count("*").alias("drawn"), top_k.alias("sizes")).write.format(
        "noop"
    ).mode("append").save()
    # Spark reports no metrics for input that it knows to be empty.
    n_sampled = obs.get.get("drawn", 0)
    sizes_json = obs.get.get("sizes", "[]")
    cores = df.sparkSession.sparkContext.defaultParallelism
    threshold = min(
        max_rows * fraction, max(_MIN_SKEWED_ROWS * fraction, 2 * n_sampled / cores)
    )
    skewed = [
        str(entry["item"])
        for entry in json.loads(sizes_json)
        if entry["count"] > threshold
    ]
    return BlockStats(
        round(n_sampled / fraction),
        expr(f"{block_hash} IN ({', '.join(skewed)})") if skewed else None,
    )


def deduplicate_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    version: Sequence[str],
    *,
    crowded: Column | None,
) -> DataFrame:
    """Keep the row with the highest `version` per `keys` and `order` value, in blocks that each fit in a task.

    Without skew, deduplication and downstream windows share a single shuffle by block. Otherwise only the skewed
    blocks are range-partitioned evenly, and `block` becomes a struct of block and range. The range boundaries
    are sampled, so a checkpoint keeps them stable for all later steps.
    """
    block_keys = [*keys, "block"]
    dedup_keys = [*keys, "block", *order]
    if crowded is None:
        return latest(df.repartition(*block_keys), dedup_keys, version)
    non_skewed, skewed = (
        latest(df.filter(predicate), dedup_keys, version)
        for predicate in (~crowded, crowded)
    )
    partitioned = skewed.repartitionByRange(*dedup_keys).withColumn(
        "_range", spark_partition_id()
    )
    combined = non_skewed.withColumn("_range", lit(0)).union(checkpoint(partitioned))
    return combined.withColumn("block", struct("block", "_range")).drop("_range")


def block_offsets(
    df: DataFrame, keys: Sequence[str], block_cols: Sequence[str], predicate: Column
) -> DataFrame:
    """Per key and block, count the rows matching `predicate` in earlier blocks (`offset`) and all blocks (`total`).

    Adding the offset to a running count within the block gives the running count for the whole key.
    """
    key_window = Window.partitionBy(*keys)
    sizes = df.groupBy(*keys, *block_cols).agg(count_if(predicate).alias("size"))
    return sizes.select(
        *keys,
        *block_cols,
        (
            F.sum("size").over(cumulative_frame(key_window.orderBy(*block_cols)))
            - col("size")
        ).alias("offset"),
        F.sum("size").over(key_window).alias("total"),
    )


def with_row_positions(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based position within its key (`place`) and the key's row count (`total`).

    Rows are range-partitioned evenly, checkpointed to keep the boundaries stable, and numbered within each partition.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn("block", spark_partition_id())
    )
    ranked = partitioned.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys, "block").orderBy(*order))
    )
    with_offsets = ranked.join(
        block_offsets(partitioned, keys, ["block"], lit(True)), [*keys, "block"]
    )
    return with_offsets.selectExpr(*df.columns, "offset + place - 1 AS place", "total")


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amounts: dict[str, Column],
    *,
    one_block: bool,
) -> DataFrame:
    """Add the running sum of each amount per key. Set `one_block` to skip the carry-over if each key has one block."""
    block_keys = [*keys, "block"]
    block_window = cumulative_frame(Window.partitionBy(*block_keys).orderBy(*order))
    local_sums = df.withColumns(
        {name: F.sum(amount).over(block_window) for name, amount in amounts.items()}
    )
    if one_block:
        return local_sums
    preceding_blocks = preceding_frame(Window.partitionBy(*keys).orderBy("block"))
    totals = df.groupBy(*block_keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    carry = struct(
        *(F.sum(name).over(preceding_blocks).alias(name) for name in amounts)
    ).alias("_carry")
    running_sums = {
        name: expr(f"{name} + coalesce(_carry.{name}, 0)") for name in amounts
    }
    return (
        local_sums.join(totals.select(*block_keys, carry), block_keys)
        .withColumns(running_sums)
        .drop("_carry")
    )


def with_sliding_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add window columns whose frames span at most `before` preceding and `after` following rows within a key.

    `build_columns` takes the ordered window and returns the new columns. Rows whose frame lies within their
    block are computed per block. The rest are computed in a second pass over the rows near block boundaries,
    which include every row that their frames can cover.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy(*order)
    row_number = F.row_number().over(block_window)
    block_size = count("*").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    indexed = df.withColumns(
        {"_from_start": row_number - 1, "_to_end": block_size - row_number}
    )
    frame_fits = expr(f"_from_start >= {before:d} AND _to_end >= {after:d}")
    # A block shorter than the frame contains no complete frame, so it skips the first pass.
    eligible = indexed.filter(f"_from_start + _to_end >= {before + after:d}")
    interior = eligible.withColumns(build_columns(block_window)).filter(frame_fits)
    boundary_rows = indexed.filter(f"least(_from_start, _to_end) < {before + after:d}")
    cross_block = boundary_rows.withColumns(
        build_columns(Window.partitionBy(*keys).orderBy(*order))
    ).filter(~frame_fits)
    return interior.unionByName(cross_block).drop("block", "_from_start", "_to_end")


def asof_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    *,
    crowded: Column | None,
) -> DataFrame:
    """Join each distinct event to its key's latest state at or before its `time_col`, with unbounded lookback.

    `states` must have one row per key and time. Events with no matching state get nulls. The two sides are
    unioned and sorted per block, and each block is initialized with the last state of the preceding blocks.
    """
    block_keys = [*keys, "block"]
    value_cols = [
        name for name in states.columns if name not in (*block_keys, time_col)
    ]
    state_changes = states.select(
        *block_keys, time_col, struct(time_col, *value_cols).alias("_state")
    )
    combined = events.unionByName(state_changes, allowMissingColumns=True)
    # States have a null event ID and nulls sort first, so they precede events with the same timestamp.
    order = [time_col, id_col]
    deduped = deduplicate_in_blocks(combined, keys, order, [id_col], crowded=crowded)

    last_state = last("_state", ignorenulls=True)
    is_event = col(id_col).isNotNull()
    block_rows = combined if crowded is None else deduped
    initial_states = (
        block_rows.filter(is_event)
        .select(*block_keys)
        .distinct()
        .unionByName(
            block_rows.filter("_state IS NOT NULL").select(*block_keys, "_state"),
            allowMissingColumns=True,
        )
        .groupBy(*block_keys)
        .agg(F.max("_state").alias("_state"))
        .select(
            *block_keys,
            last_state.over(
                preceding_frame(Window.partitionBy(*keys).orderBy("block"))
            ).alias("_opening"),
        )
    )
    return (
        deduped.withColumn(
            "_state",
            last_state.over(
                cumulative_frame(Window.partitionBy(*block_keys).orderBy(*order))
            ),
        )
        .filter(is_event)
        .join(initial_states, block_keys, "left")
        .selectExpr(
            *events.columns,
            *(f"coalesce(_state, _opening).{name} AS {name}" for name in value_cols),
        )
        .drop("block")
    )
