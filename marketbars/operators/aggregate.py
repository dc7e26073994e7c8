"""Aggregate trades into bars, and roll up bars to coarser timeframes.

All aggregates support partial aggregation, so a high-volume instrument is processed by many tasks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import time

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_utc_timestamp,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    timestamp_millis,
    try_divide,
    unix_micros,
    unix_millis,
    weekday,
    when,
)

from marketbars.functions.days import DAY_MS, HOUR_MS, MINUTE_MS, day_of
from marketbars.functions.numbers import is_positive_finite, null_if_zero
from marketbars.functions.timeframes import ONE_DAY, Timeframe
from marketbars.operators.blocks import MAX_BLOCK_ROWS, estimate_block_stats
from marketbars.operators.ticks import TRADE_COLUMNS, is_valid_tick
from marketbars.schemas import BAR, INSTRUMENT, SERIES

# A task holds all of its distinct trades in memory during deduplication.
TRADES_PER_TASK = 400_000


@dataclass(frozen=True)
class TradingHours:
    """The regular session of an exchange from Monday to Friday, in its local time zone."""

    zone: str
    opens: time
    closes: time


NEW_YORK = TradingHours("America/New_York", time(9, 30), time(16, 0))


def trade_order() -> Column:
    """Return a numeric sort key that orders trades by `ts`, then by `seq`.

    A struct would give the same order, but Spark needs a fixed-width value to use hash aggregation and avoid a sort.
    """
    micros = unix_micros("ts").cast("decimal(18,0)")
    return micros * lit(str(2**64)).cast("decimal(20,0)") + col("seq")


def trade_aggregates() -> list[Column]:
    """Return bar aggregates over trades with `price`, `size` and `order`, with `turnover` in place of `vw`."""
    return [
        min_by("price", "order").alias("o"),
        F.max("price").alias("h"),
        F.min("price").alias("l"),
        max_by("price", "order").alias("c"),
        F.sum("size").alias("v"),
        F.sum(col("price") * col("size")).alias("turnover"),
        count("*").alias("n"),
    ]


def finalize_bars(aggregated: DataFrame) -> DataFrame:
    """Compute the VWAP from the output of `trade_aggregates` and select the bar columns."""
    return aggregated.withColumn("vw", try_divide("turnover", "v")).select(
        *SERIES, *BAR
    )


def bars_from_trades(
    ticks: DataFrame, *timeframes: Timeframe, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Aggregate valid, deduplicated ticks into bars of one or more timeframes. Empty buckets produce no bar.

    Deduplication and aggregation share one shuffle by instrument and bucket. Buckets that a sketch detects as skewed
    are partitioned by trade instead, with partial deduplication on the map side.
    The partition count scales with the number of ticks, which keeps memory per task bounded.

    Multiple timeframes share one pass: trades are pre-aggregated to a grain that nests in all of them, and only
    those partial bars are replicated per timeframe.
    """
    if not timeframes:
        raise ValueError("at least one timeframe is required")
    candidates = (*timeframes, ONE_DAY, Timeframe(1, "minute"))
    grain = next(
        fine
        for fine in candidates
        if all(fine.nests_in(coarse) for coarse in timeframes)
    )
    partial_bars = _aggregate_ticks_by_bucket(ticks, grain, max_block_rows)
    if timeframes == (grain,):
        return finalize_bars(partial_bars)
    merged = _group_by_coarser_bucket(
        partial_bars, [(grain, coarse) for coarse in timeframes]
    ).agg(
        *_price_aggregates(),
        *(F.sum(name).alias(name) for name in ("v", "turnover", "n")),
    )
    return finalize_bars(merged)


def roll_up(bars: DataFrame, steps: Sequence[tuple[Timeframe, Timeframe]]) -> DataFrame:
    """Roll up current, valid bars for each (finer, coarser) pair of timeframes in one pass."""
    for finer, coarser in steps:
        if not finer.nests_in(coarser):
            raise ValueError(
                f"{finer.label} buckets do not nest in {coarser.label} buckets"
            )
    if len({coarser for _, coarser in steps}) < len(steps):
        raise ValueError("a timeframe can be rolled up from only one finer timeframe")
    return _group_by_coarser_bucket(bars, steps).agg(*_bar_aggregates())


def session_bars(bars: DataFrame, hours: TradingHours = NEW_YORK) -> DataFrame:
    """Aggregate intraday bars that start in regular trading hours into one bar per instrument and local day."""
    local_ms = unix_millis(from_utc_timestamp(timestamp_millis("t"), hours.zone))
    open_ms, close_ms = (
        bound.hour * HOUR_MS + bound.minute * MINUTE_MS
        for bound in (hours.opens, hours.closes)
    )
    localized = bars.withColumn("local_ms", local_ms).withColumn(
        "day", day_of("local_ms")
    )
    in_session = localized.filter(
        (weekday("day") < 5) & pmod("local_ms", DAY_MS).between(open_ms, close_ms - 1)
    )
    return in_session.groupBy(*INSTRUMENT, "day").agg(
        *_bar_aggregates(), count("*").alias("bars")
    )


def _aggregate_ticks_by_bucket(
    ticks: DataFrame, grain: Timeframe, max_block_rows: int
) -> DataFrame:
    block_keys = [*INSTRUMENT, "block"]

    def aggregate(trades: DataFrame) -> DataFrame:
        aggregated = (
            trades.distinct()
            .withColumn("order", trade_order())
            .groupBy(*block_keys)
            .agg(*trade_aggregates())
        )
        return aggregated.withColumnRenamed("block", "t").withColumn(
            "timeframe", lit(grain.label)
        )

    bucketed = ticks.select(
        *TRADE_COLUMNS, grain.bucket_start("unix_millis(ts)").alias("block")
    )
    valid = bucketed.filter(is_valid_tick())
    row_count, skewed = estimate_block_stats(bucketed, INSTRUMENT, max_block_rows)
    partitions = max(
        math.ceil(row_count / TRADES_PER_TASK),
        ticks.sparkSession.sparkContext.defaultParallelism,
    )
    if skewed is None:
        return aggregate(valid.repartition(partitions, *block_keys))
    return aggregate(valid.filter(~skewed).repartition(partitions, *block_keys)).union(
        aggregate(valid.filter(skewed))
    )


def _group_by_coarser_bucket(
    bars: DataFrame, steps: Sequence[tuple[Timeframe, Timeframe]]
) -> GroupedData:
    buckets = [
        struct(
            lit(finer.label).alias("finer"),
            lit(coarser.label).alias("coarser"),
            coarser.bucket_start("t").alias("coarse_t"),
        )
        for finer, coarser in dict.fromkeys(steps)
    ]
    return (
        bars.filter(col("timeframe").isin([finer.label for finer, _ in steps]))
        .select("*", inline(array(*buckets)))
        .filter(col("timeframe") == col("finer"))
        .groupBy(
            *INSTRUMENT, col("coarser").alias("timeframe"), col("coarse_t").alias("t")
        )
    )


def _price_aggregates() -> list[Column]:
    return [
        min_by("o", "t").alias("o"),
        F.max("h").alias("h"),
        F.min("l").alias("l"),
        max_by("c", "t").alias("c"),
    ]


def _bar_aggregates() -> list[Column]:
    weight = when(is_positive_finite("vw"), col("v"))
    return [
        *_price_aggregates(),
        F.sum("v").alias("v"),
        try_divide(F.sum(weight * col("vw")), F.sum(weight)).alias("vw"),
        null_if_zero("sum(n)").alias("n"),
    ]
