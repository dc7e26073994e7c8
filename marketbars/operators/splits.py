"""Adjust historical bars for stock splits and find stored ranges that splits have made stale."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lead,
    lit,
    max_by,
    product,
    try_divide,
)

from marketbars.functions.days import day_of
from marketbars.functions.numbers import is_positive_finite
from marketbars.operators.ordered import cumulative_frame
from marketbars.schemas import BAR, INSTRUMENT, PRICES, SERIES


def with_later_splits(
    df: DataFrame, day: Column, splits: DataFrame, today: date
) -> DataFrame:
    """Add the count (`split_count`) and cumulative ratio (`factor`) of the splits after each row's day.

    Uses the latest valid announcement per ex-date and ignores ex-dates after `today`. An instrument's splits
    define non-overlapping date intervals with one factor each, so the range join matches at most one per row.
    """
    effective_splits = (
        splits.filter(is_positive_finite("ratio") & (col("ex_day") <= today))
        .groupBy(*INSTRUMENT, "ex_day")
        .agg(max_by("ratio", "split_id").alias("ratio"))
    )
    desc_window = Window.partitionBy(*INSTRUMENT).orderBy(desc("ex_day"))
    intervals = effective_splits.select(
        *(col(name).alias(f"era_{name}") for name in INSTRUMENT),
        lead("ex_day").over(desc_window).alias("era_start"),
        col("ex_day").alias("era_end"),
        product("ratio").over(cumulative_frame(desc_window)).alias("factor"),
        count("*").over(cumulative_frame(desc_window)).alias("split_count"),
    )
    join_conditions = [
        *(col(name) == col(f"era_{name}") for name in INSTRUMENT),
        col("era_start").isNull() | (day >= col("era_start")),
        day < col("era_end"),
    ]
    return df.join(intervals, join_conditions, "left").select(
        *df.columns,
        coalesce("factor", lit(1.0)).alias("factor"),
        coalesce("split_count", lit(0)).alias("split_count"),
    )


def adjust_for_splits(bars: DataFrame, splits: DataFrame, today: date) -> DataFrame:
    """Apply splits up to `today` to unadjusted bars, preserving price times volume."""
    adjusted_prices = {name: try_divide(name, "factor") for name in (*PRICES, "vw")}
    return (
        with_later_splits(bars, day_of("t"), splits, today)
        .withColumns({**adjusted_prices, "v": col("v") * col("factor")})
        .select(*SERIES, *BAR, "factor")
    )


def stale_ranges(stored_bars: DataFrame, splits: DataFrame, today: date) -> DataFrame:
    """Return the stored date range of each series that precedes a split and should be refetched."""
    days = (
        stored_bars.filter("t > 0")
        .groupBy(*SERIES, day_of("t").alias("day"))
        .agg(count_distinct("t").alias("bars"))
    )
    stale_days = with_later_splits(days, col("day"), splits, today).filter(
        "split_count > 0"
    )
    return stale_days.groupBy(*SERIES).agg(
        F.min("day").alias("from_day"),
        F.max("day").alias("to_day"),
        F.sum("bars").alias("stale_bars"),
        F.max("split_count").alias("split_count"),
    )
