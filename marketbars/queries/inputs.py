"""Loaders for the input datasets shared by multiple jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketbars.functions.timeframes import Timeframe
from marketbars.operators import bars, coverage, daily, splits, ticks, watermarks
from marketbars.plans.targets import Listings
from marketbars.schemas import SERIES
from marketbars.sources.tables import read_table, read_tables


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated trades."""
    return ticks.distinct_valid_trades(read_table(spark, data_dir, "ticks"))


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars from all runs."""
    return read_table(spark, data_dir, "stored_bars")


def current_bars(
    spark: SparkSession, data_dir: str, timeframe: Timeframe | None = None
) -> DataFrame:
    """Return the latest version of each stored bar, optionally filtered by timeframe."""
    return bars.current_bars(stored_bars(spark, data_dir), timeframe)


def closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one daily bar with a valid close per instrument and day."""
    return daily.daily_closes(stored_bars(spark, data_dir))


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log returns, excluding outliers."""
    return daily.log_returns(closes(spark, data_dir))


def tracked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tracked series that can be fetched."""
    return watermarks.valid_series(read_table(spark, data_dir, "tracked_series"))


def saved_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved watermarks, dropping entries with an unparseable date."""
    return watermarks.parse_watermark_entries(
        read_table(spark, data_dir, "progress_entries")
    )


def ranges_to_refetch(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    """Return the date ranges that are missing from the stored history or were invalidated by a later split."""
    stored_df = stored_bars(spark, data_dir)
    range_cols = [*SERIES, "from_day", "to_day"]
    stale_df = splits.stale_ranges(
        stored_df, read_table(spark, data_dir, "splits"), today
    )
    return (
        coverage.missing_ranges(stored_df)
        .select(*range_cols)
        .union(stale_df.select(*range_cols))
    )


def listings(spark: SparkSession, data_dir: str) -> Listings:
    """Return the asset configs with their downloaded listing pages and ticker lookups."""
    return Listings(
        *read_tables(spark, data_dir, "asset_specs", "listing_pages", "ticker_lookups")
    )
