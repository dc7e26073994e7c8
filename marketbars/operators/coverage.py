"""Completeness metrics for the stored history: gaps, market calendars, bars per job, and active instruments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    next_day,
    struct,
    unix_date,
    weekday,
    when,
    xxhash64,
)

from marketbars.functions.days import day_of, weekdays_before
from marketbars.functions.numbers import floor_div
from marketbars.functions.timeframes import (
    ONE_DAY,
    has_valid_label,
    is_intraday,
    label_multiplier,
    label_units_per_day,
)
from marketbars.operators.ordered import preceding_frame, cumulative_frame
from marketbars.operators.ranges import explode_into_periods, period_index
from marketbars.schemas import INSTRUMENT, MARKET, SERIES

# 2^14 registers give a standard error of 0.8% in 8 KB per sketch.
SKETCH_BITS = 14


def missing_ranges(stored: DataFrame) -> DataFrame:
    """Return the gaps between stored days of daily and intraday series, as date ranges to backfill.

    Crypto is expected every day and other asset classes from Monday to Friday; holidays are not accounted for.
    """
    days = _stored_days(stored, SERIES)
    gaps = days.withColumn(
        "next_day", lead("day").over(Window.partitionBy(*SERIES).orderBy("day"))
    )
    gap_start = date_add("day", 1)
    gap_end = date_sub("next_day", 1)
    is_crypto = col("asset_class") == "crypto"

    def roll_to_trading_day(day: Column, fallback: Column) -> Column:
        return when(is_crypto | (weekday(day) < 5), day).otherwise(fallback)

    weekdays = weekdays_before(col("next_day")) - weekdays_before(gap_start)
    return gaps.select(
        *SERIES,
        roll_to_trading_day(gap_start, next_day(gap_start, "Mon")).alias("from_day"),
        roll_to_trading_day(gap_end, date_sub(next_day(gap_end, "Fri"), 7)).alias(
            "to_day"
        ),
        when(is_crypto, datediff("next_day", gap_start))
        .otherwise(weekdays)
        .alias("missing_days"),
    ).filter("missing_days > 0")


def market_calendars(stored: DataFrame) -> DataFrame:
    """Infer a calendar per source and asset class: a day is open if at least half the listed instruments have bars.

    An instrument is listed from its first day with bars to its last. The listed count is a running sum of listing and
    delisting events, which avoids a row per instrument and missing day. Days with no listed instruments are omitted.
    """
    present = _stored_days(stored, INSTRUMENT)
    spans = present.groupBy(*INSTRUMENT).agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    events = spans.selectExpr(
        *MARKET, "stack(2, first, 1, last + 1, -1) AS (day, joined)", "0 AS present"
    )
    window = Window.partitionBy(*MARKET).orderBy("day")
    # Each day with bars or events starts an interval that also covers the empty days before the next one.
    intervals = (
        events.union(present.selectExpr(*MARKET, "day", "0", "1"))
        .groupBy(*MARKET, "day")
        .agg(F.sum("joined").alias("joined"), F.sum("present").alias("present"))
        .withColumns(
            {
                "listed": F.sum("joined").over(cumulative_frame(window)),
                "next": lead("day").over(window),
            }
        )
        .filter("listed > 0")
    )
    return (
        intervals.selectExpr(
            *MARKET,
            "listed",
            "present",
            "posexplode(sequence(day, next - 1)) AS (place, day)",
        )
        .selectExpr(*MARKET, "day", "listed", "IF(place = 0, present, 0) AS present")
        .withColumn("is_open", 2 * col("present") >= col("listed"))
        .withColumn(
            "previous_open_day",
            F.max(when(col("is_open"), col("day"))).over(preceding_frame(window)),
        )
    )


def job_coverage(results: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the number of bars stored in each logged job's date range with the maximum possible.

    Bars are pre-aggregated per day, and identical job ranges are deduplicated before the join.
    """
    range_keys = [*SERIES, "from_day", "to_day"]
    jobs = results.filter(has_valid_label())
    daily_counts = stored.groupBy(*SERIES, day_of("t").alias("day")).agg(
        count_distinct("t").alias("bars")
    )
    periods = explode_into_periods(
        jobs.select(*range_keys)
        .distinct()
        .withColumn("whole", struct("from_day", "to_day"))
    )
    range_counts = (
        periods.join(
            daily_counts.withColumn("period", period_index("day")), [*SERIES, "period"]
        )
        .filter(col("day").between(col("from_day"), col("to_day")))
        .groupBy(*SERIES, "whole.from_day", "whole.to_day")
        .agg(F.sum("bars").alias("stored"), count("*").alias("days_with_bars"))
    )
    days = greatest(datediff("to_day", "from_day") + 1, lit(0)).cast("bigint")
    max_bars = days * greatest(
        floor_div(label_units_per_day(), label_multiplier()), lit(1)
    )
    return (
        jobs.select("result_id", *range_keys)
        .distinct()
        .join(range_counts, range_keys, "left")
        .select(
            "result_id",
            *SERIES,
            days.alias("days"),
            max_bars.alias("max_bars"),
            (max_bars + floor_div(max_bars, 5)).alias("capacity"),
            coalesce("stored", lit(0)).alias("stored"),
            (days - coalesce("days_with_bars", lit(0))).alias("empty_days"),
        )
    )


def active_instruments(stored: DataFrame, *, trailing_days: int = 30) -> DataFrame:
    """Estimate the distinct count of instruments with bars per asset class, daily and over a trailing window.

    Each day is aggregated into one HyperLogLog sketch, and the trailing count comes from the union of those sketches.
    """
    daily_sketches = (
        stored.filter("t > 0")
        .groupBy("asset_class", day_of("t").alias("day"))
        .agg(hll_sketch_agg(xxhash64("source", "ticker"), SKETCH_BITS).alias("sketch"))
    )
    trailing_window = (
        Window.partitionBy("asset_class")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - trailing_days, 0)
    )
    return daily_sketches.select(
        "asset_class",
        "day",
        hll_sketch_estimate("sketch").alias("active_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            f"active_{trailing_days}d"
        ),
    )


def _stored_days(stored: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key's distinct days with a daily or intraday bar."""
    filtered = stored.filter(
        (col("t") > 0) & ((col("timeframe") == ONE_DAY.label) | is_intraday())
    )
    return filtered.select(*keys, day_of("t").alias("day")).distinct()
