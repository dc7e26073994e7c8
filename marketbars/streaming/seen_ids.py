"""Exact stream deduplication using sparse bitmaps, at about one bit per id.

With unbounded lateness, ids can never expire, so a state store would hold one entry per row indefinitely. Sequential
ids are dense, however, so each range of 32,768 ids is stored as one row with a bitmap. Only non-zero 64-bit words
are stored, so sparse ids cost one word each rather than a full bitmap.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    expr,
    inline,
    shiftright,
    sort_array,
    struct,
)

from marketbars.sinks.tables import KeyedTable

# The low bits of an id are its offset within a word; the low bits of a word index are its offset within a range.
_WORD_BITS, _RANGE_BITS = 6, 9
# Maximum number of `id_range` intervals in the predicate pushed down to the bitmap scan.
_MAX_INTERVALS = 32


class SeenIds:
    """The set of values seen in the integer column `id_column`, stored in `table` with one row per non-empty range."""

    def __init__(self, spark: SparkSession, path: str, id_column: str) -> None:
        schema = "id_range bigint, words array<struct<word:bigint,bits:bigint>>"
        self.table = KeyedTable(
            spark,
            path,
            schema,
            ["id_range"],
            merge=lambda df: _build_bitmaps(_explode_bitmap_words(df)),
        )
        self._id = f"bigint({id_column})"
        self._word = expr(f"shiftright({self._id}, {_WORD_BITS})")
        self._bit = expr(f"shiftleft(1L, int({self._id} & {2**_WORD_BITS - 1}))")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows whose id is not in the set. Rows that share an id must be exact duplicates.

        Duplicates are dropped map-side, and only the bitmaps returned by `near` are exploded.
        """
        is_bit_set = (col("word") == self._word) & (
            col("bits").bitwiseAND(self._bit) != 0
        )
        # Spark would push an anti join below `distinct`, where heavily duplicated ids would skew a single task.
        joined = df.distinct().join(
            _explode_bitmap_words(self.near(df)), is_bit_set, "left"
        )
        return joined.filter("word IS NULL").select(df.columns)

    def near(self, df: DataFrame) -> DataFrame:
        """Return the stored bitmaps that could contain the ids in `df`, pruning nearly all others.

        One very late row must not trigger a scan of all later history. A wide span of ids is therefore split into
        intervals, each narrowed to its own min and max, so that Parquet can skip row groups. A semi join then keeps
        only the ranges present in `df`.
        """
        id_range = col("id_range")
        bitmaps = self.table.load(self.table.parts())
        input_ranges = df.select(shiftright(self._word, _RANGE_BITS).alias("id_range"))
        min_range, max_range = input_ranges.agg(
            F.min(id_range), F.max(id_range)
        ).first()
        if min_range is None or max_range - min_range < _MAX_INTERVALS:
            return bitmaps.filter(id_range.between(min_range, max_range))
        interval_index = expr(
            f"(id_range - {min_range}) div {(max_range - min_range) // _MAX_INTERVALS + 1}"
        )
        interval_bounds = (
            input_ranges.groupBy(interval_index)
            .agg(F.min(id_range), F.max(id_range))
            .collect()
        )
        in_any_interval = reduce(
            or_, (id_range.between(low, high) for _, low, high in interval_bounds)
        )
        return bitmaps.filter(in_any_interval).join(
            input_ranges.distinct(), "id_range", "left_semi"
        )

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Add the ids in `df` to the set."""
        self.table.upsert(
            _build_bitmaps(
                df.select(self._word.alias("word"), self._bit.alias("bits"))
            ),
            batch_id,
        )


def _explode_bitmap_words(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.select(inline("words"))


def _build_bitmaps(words: DataFrame) -> DataFrame:
    merged_words = words.groupBy("word").agg(bit_or("bits").alias("bits"))
    words_by_range = merged_words.groupBy(
        shiftright("word", _RANGE_BITS).alias("id_range")
    )
    sorted_words = sort_array(collect_list(struct("word", "bits")))
    return words_by_range.agg(sorted_words.alias("words")).sortWithinPartitions(
        "id_range"
    )
