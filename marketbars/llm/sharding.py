"""Split a corpus into shards that each preserve its source distribution.

The method is proportional stratified interleaving. Rows within each stratum are shuffled by a seeded hash (the `draw`
column) and ranked. Dividing rank by stratum size spreads every stratum evenly over [0, 1), so any contiguous range of
rows ordered by this fractional rank has the overall distribution. Each stratum gets its own seeded offset; otherwise
all small strata would cluster in the middle.

That ordering is split into shards, and each shard into *blocks*, one per task. Two sorts of narrow rows determine each
stratum's hash range in each block. The texts are then shuffled directly to their blocks and sorted there.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from marketbars.llm.tables import ROW_KEY, save, with_row_numbers, with_row_key
from marketbars.operators.joins import join_on_coarse_keys


def assign_shards(
    docs: DataFrame, num_shards: int, *, by: str = "source", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot` (a consecutive index within the shard), and partition and sort the rows by them.

    Shard row counts differ by at most one. The result depends on the ids, the strata in column `by` and the seed, but
    not on input partitioning. The number of blocks is roughly the session's shuffle partition count, and a large
    stratum is spread across all of them.

    Null is a separate stratum. Duplicate rows and rows without an id or text each get a slot. With fewer rows than
    shards, some shards are empty. Empty input gives empty output. Existing `shard` and `slot` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    blocks_per_shard = math.ceil(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) / num_shards
    )
    num_blocks = num_shards * blocks_per_shard
    # Hashing a single integer is collision-free, so `draw` is unique.
    hashed_df = with_row_key(docs).select(
        struct("*").dropFields(ROW_KEY, "shard", "slot").alias("document"),
        col(by).alias("stratum"),
        xxhash64(lit(seed), ROW_KEY).alias("draw"),
    )
    block_ranges, total_rows = _compute_block_ranges(
        hashed_df.drop("document"), num_blocks, seed
    )

    def start_offset(partition_col: str, num_partitions: int) -> Column:
        return expr(
            f"({partition_col} * {total_rows}L + {num_partitions - 1}) div {num_partitions}"
        )

    def row_index(*partition_cols: str, order_by: list[str]) -> Column:
        return (
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
            - 1
        )

    return (
        join_on_coarse_keys(
            hashed_df.withColumn("band", _band("draw", num_blocks)),
            block_ranges,
            ["stratum", "band"],
        )
        .filter("draw BETWEEN first_draw AND last_draw")
        .repartitionById(num_blocks, "block")
        .withColumn(
            "rank", col("first_rank") + row_index("block", "stratum", order_by=["draw"])
        )
        .withColumn("fraction", _fractional_rank(seed))
        .withColumn(
            "position",
            start_offset("block", num_blocks)
            + row_index("block", order_by=["fraction", "draw"]),
        )
        .withColumn("shard", expr(f"int(block div {blocks_per_shard})"))
        .select(
            "document.*",
            "shard",
            (col("position") - start_offset("shard", num_shards)).alias("slot"),
        )
    )


def write_shards(
    docs: DataFrame, num_shards: int, path: str, *, by: str = "source", seed: int = 0
) -> DataFrame:
    """Write the result of `assign_shards` to a new directory as Parquet partitioned by `shard`, and read it back.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded_df = assign_shards(docs, num_shards, by=by, seed=seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _compute_block_ranges(
    hashed_df: DataFrame, num_blocks: int, seed: int
) -> tuple[DataFrame, int]:
    """Return each stratum's hash range and first rank in each block, along with the total row count.

    Each range is replicated for every `band` it overlaps, so rows can be matched to ranges with an equi-join. Spark
    broadcasts the table if its materialized size is small enough.
    """
    shuffled_df = with_row_numbers(hashed_df, "place", "stratum", "draw")
    stratum_stats = save(
        shuffled_df.groupBy("stratum").agg(
            F.min("place").alias("first"), count("*").alias("size")
        )
    )
    total_rows = stratum_stats.agg(F.sum("size")).first()[0] or 1
    ranked_df = join_on_coarse_keys(shuffled_df, stratum_stats, ["stratum"]).selectExpr(
        "stratum", "size", "draw", "place - first AS rank"
    )
    block_ranges = (
        with_row_numbers(ranked_df, "position", _fractional_rank(seed), "draw")
        .groupBy(
            "stratum",
            "size",
            expr(f"int(position * {num_blocks} div {total_rows}) AS block"),
        )
        .agg(
            F.min("draw").alias("first_draw"),
            F.max("draw").alias("last_draw"),
            F.min("rank").alias("first_rank"),
        )
    )
    bands = sequence(_band("first_draw", num_blocks), _band("last_draw", num_blocks))
    return save(block_ranges.withColumn("band", explode(bands))), total_rows


def _fractional_rank(seed: int) -> Column:
    stratum_offset = shiftrightunsigned(xxhash64(lit(seed), "stratum"), 32) / (1 << 32)
    return (col("rank") + stratum_offset) / col("size")


def _band(hash_col: str, num_blocks: int) -> Column:
    """Bucket a hash by its leading bits, giving roughly as many bands as blocks."""
    return shiftright(hash_col, 64 - num_blocks.bit_length())
