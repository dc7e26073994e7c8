"""Watermarks: the last fetched date for each series.

A watermark table has one row per `progress_key` and `timeframe`, with the date in `last_day`. The key is
`source:asset_class:ticker` or, in the legacy format, a bare ticker. A legacy entry is the fallback for that
ticker in any asset class and source that has no fully qualified entry yet.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, date_add, lit, when

from marketbars.functions.days import day_of, parse_day, years_before
from marketbars.functions.timeframes import has_valid_label
from marketbars.schemas import INSTRUMENT, SERIES, WATERMARK_KEY

BACKFILL_YEARS = 2


def progress_key() -> Column:
    """Build the fully qualified progress key from the instrument columns."""
    return concat_ws(":", *INSTRUMENT).alias("progress_key")


def candidate_watermark() -> Column:
    """Return the date through which a successful job has fully loaded its series."""
    return coalesce("settled_day", "to_day")


def backfill_start(today: date, years: int) -> date:
    """Return the first date to fetch for a series with no watermark."""
    if years < 1:
        raise ValueError(f"backfill years must be at least 1, not {years}")
    return years_before(today, years)


def parse_watermark_entries(entries: DataFrame) -> DataFrame:
    """Parse saved entries with a string `last_day` into a watermark table, dropping unparseable dates."""
    return entries.select(
        *WATERMARK_KEY, parse_day("last_day").alias("last_day")
    ).dropna()


def unreadable_entries(entries: DataFrame) -> DataFrame:
    """Return the saved entries that `parse_watermark_entries` drops because `last_day` cannot be parsed."""
    return entries.filter(parse_day("last_day").isNull())


def valid_series(tracked_series: DataFrame) -> DataFrame:
    """Return the distinct tracked series with a valid timeframe label."""
    return tracked_series.filter(has_valid_label()).select(*SERIES).distinct()


def invalid_series(tracked_series: DataFrame) -> DataFrame:
    """Return the distinct tracked series that cannot be fetched because their timeframe label is invalid."""
    return tracked_series.filter(~has_valid_label()).select(*SERIES).distinct()


def with_watermarks(series: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add each series' watermark as `last_day`, along with its `origin`: `full`, `legacy` or `none`."""
    full_watermarks = watermarks.selectExpr(*WATERMARK_KEY, "last_day AS full_day")
    legacy_watermarks = watermarks.selectExpr(
        "progress_key AS ticker", "timeframe", "last_day AS legacy_day"
    )
    origin_expr = "CASE WHEN full_day IS NOT NULL THEN 'full' WHEN legacy_day IS NOT NULL THEN 'legacy' ELSE 'none' END"
    return (
        series.withColumn("progress_key", progress_key())
        .join(full_watermarks, WATERMARK_KEY, "left")
        .join(legacy_watermarks, ["ticker", "timeframe"], "left")
        .selectExpr(
            *series.columns,
            f"{origin_expr} AS origin",
            "coalesce(full_day, legacy_day) AS last_day",
        )
    )


def new_series(series: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the series with neither a fully qualified nor a legacy watermark."""
    return (
        with_watermarks(series, watermarks)
        .filter("last_day IS NULL")
        .select(*series.columns)
    )


def seed(
    series: DataFrame, watermarks: DataFrame, today: date, years: int = BACKFILL_YEARS
) -> DataFrame:
    """Add an initial watermark for each new series, flagged `seeded` and dated the day before the backfill start.

    Persisting the seed keeps the backfill start date fixed even if the backfill fails for several days.
    """
    seed_date = backfill_start(today, years) - timedelta(days=1)
    seeds = new_series(series, watermarks).select(
        progress_key(),
        "timeframe",
        lit(seed_date).alias("last_day"),
        lit(True).alias("seeded"),
    )
    return watermarks.withColumn("seeded", lit(False)).unionByName(seeds.distinct())


def pending_ranges(
    series: DataFrame, watermarks: DataFrame, today: date, years: int = BACKFILL_YEARS
) -> DataFrame:
    """Return each series' missing date range through yesterday. Up-to-date series are omitted."""
    ranges = with_watermarks(series, watermarks).select(
        *SERIES,
        "origin",
        coalesce(date_add("last_day", 1), lit(backfill_start(today, years))).alias(
            "from_day"
        ),
        lit(today - timedelta(days=1)).alias("to_day"),
    )
    return ranges.filter(col("from_day") <= col("to_day"))


def advance(watermarks: DataFrame, job_results: DataFrame) -> DataFrame:
    """Merge successful job results into the watermarks, keeping each prior value as `previous_day`.

    The merge takes the latest date, so watermarks never regress and duplicate or out-of-order results are safe.
    """
    existing = watermarks.select(
        *WATERMARK_KEY, "last_day", col("last_day").alias("previous_day")
    )
    candidates = job_results.filter("ok").select(
        progress_key(), "timeframe", candidate_watermark().alias("last_day")
    )
    return (
        existing.unionByName(candidates, allowMissingColumns=True)
        .groupBy(*WATERMARK_KEY)
        .agg(
            F.max("last_day").alias("last_day"),
            F.max("previous_day").alias("previous_day"),
        )
    )


def audit(
    series: DataFrame, watermarks: DataFrame, stored_bars: DataFrame
) -> DataFrame:
    """Compare each series' watermark with the date of its latest stored bar and report the result as `status`."""
    last_bars = (
        stored_bars.filter("t > 0")
        .groupBy(*SERIES)
        .agg(day_of("max(t)").alias("last_bar_day"))
    )
    watermark_day = col("last_day")
    last_bar_day = col("last_bar_day")
    status = (
        when(watermark_day.isNull() & last_bar_day.isNull(), "new")
        .when(watermark_day.isNull(), "no_watermark")
        .when(last_bar_day.isNull(), "no_bars")
        .when(watermark_day < last_bar_day, "behind")
        .when(watermark_day > last_bar_day, "ahead")
        .otherwise("level")
    )
    joined = with_watermarks(series, watermarks).join(last_bars, SERIES, "left")
    return joined.select(*SERIES, watermark_day, last_bar_day, status.alias("status"))
