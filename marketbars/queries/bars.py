"""Jobs that build, transform and validate bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from marketbars.functions.days import day_of
from marketbars.functions.timeframes import FIVE_MINUTES, Timeframe
from marketbars.operators import aggregate, coverage, daily, quality, ticks
from marketbars.operators.bars import current_bars, fill_gaps, is_valid_bar
from marketbars.operators.panel import daily_panel
from marketbars.operators.splits import adjust_for_splits
from marketbars.queries import LAST_RUN_DAY, inputs
from marketbars.schemas import SERIES, VERSION
from marketbars.session import cached, resolve_output_folder
from marketbars.sinks.tables import publish
from marketbars.sources.tables import read_table

CALENDAR_TIMEFRAMES = ("1wk", "2wk", "1mo", "3mo")
ROLLUP_STEPS = (("5min", "15min"), ("5min", "1h"), ("1d", "1wk"), ("1d", "1mo"))


def time_bars(
    spark: SparkSession, data_dir: str, *, timespan: str = "minute", multiplier: int = 5
) -> DataFrame:
    """Aggregate each instrument's trades into fixed-interval bars (five minutes by default)."""
    return aggregate.bars_from_trades(
        read_table(spark, data_dir, "ticks"), Timeframe(multiplier, timespan)
    )


def calendar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly, fortnightly, monthly and quarterly bars from trades."""
    return aggregate.bars_from_trades(
        read_table(spark, data_dir, "ticks"), *map(Timeframe.parse, CALENDAR_TIMEFRAMES)
    )


def rollup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample stored five-minute and daily bars to coarser timeframes to avoid extra downloads."""
    steps = [
        (Timeframe.parse(source_tf), Timeframe.parse(target_tf))
        for source_tf, target_tf in ROLLUP_STEPS
    ]
    return aggregate.roll_up(
        inputs.current_bars(spark, data_dir).filter(is_valid_bar()), steps
    )


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily stock bars for the regular New York session, excluding extended-hours bars."""
    stocks_df = inputs.stored_bars(spark, data_dir).filter("asset_class = 'stocks'")
    return aggregate.session_bars(
        current_bars(stocks_df, FIVE_MINUTES).filter(is_valid_bar())
    )


def adjust_bars(
    spark: SparkSession, data_dir: str, *, today: date = LAST_RUN_DAY
) -> DataFrame:
    """Back-adjust stored bars for splits so that historical and current prices are comparable."""
    return adjust_for_splits(
        inputs.current_bars(spark, data_dir),
        read_table(spark, data_dir, "splits"),
        today,
    )


def reconcile_splits(
    spark: SparkSession, data_dir: str, *, today: date = LAST_RUN_DAY
) -> DataFrame:
    """Reconcile announced splits with stored prices and flag persistent price jumps with no matching split."""
    return daily.audit_splits(
        inputs.closes(spark, data_dir), read_table(spark, data_dir, "splits"), today
    )


def publish_daily_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = LAST_RUN_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the `panel` table with one validated, split-adjusted bar per ticker and trading day.

    Gaps are forward-filled and flagged. Invalid daily bars are written to `quarantine`. The previous panel stays
    readable until the new one is complete.
    """
    stored_df = inputs.stored_bars(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    with cached(
        daily.daily_bars(stored_df).withColumn("faults", quality.bar_rule_violations())
    ) as checked_df:
        publish(checked_df.filter("faults != ''"), f"{folder}/quarantine")
        adjusted_df = adjust_for_splits(
            checked_df.filter("faults = ''"),
            read_table(spark, data_dir, "splits"),
            today,
        )
        panel_df = daily_panel(
            adjusted_df.withColumn("day", day_of("t")),
            coverage.market_calendars(stored_df),
        )
        return publish(
            panel_df,
            f"{folder}/panel",
            split_by=["asset_class"],
            sort_by=["ticker", "day"],
        )


def fill_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing five-minute bars within each day using the previous close."""
    return fill_gaps(inputs.stored_bars(spark, data_dir), FIVE_MINUTES)


def validate_bars(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate all stored bars and return the invalid rows with their rule violations.

    Writes the deduplicated rows to `bars` in one pass, partitioned into `verdict=good` and `verdict=quarantined`.
    """
    checked_df = (
        inputs.stored_bars(spark, data_dir)
        .distinct()
        .withColumn("faults", quality.bar_rule_violations())
    )
    verdict = when(col("faults") == "", "good").otherwise("quarantined")
    folder = resolve_output_folder(spark, out_dir)
    published_df = publish(
        checked_df.withColumn("verdict", verdict),
        f"{folder}/bars",
        split_by=["verdict"],
    )
    return published_df.filter("verdict = 'quarantined'").select(
        *SERIES, *VERSION, "t", "faults"
    )


def infer_market_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each market's trading days from stored bars to distinguish holidays from gaps in individual series."""
    return coverage.market_calendars(inputs.stored_bars(spark, data_dir))


def reconcile_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the vendor's daily bars with its five-minute bars to find incomplete days."""
    return quality.reconcile_with_daily(
        inputs.stored_bars(spark, data_dir), FIVE_MINUTES
    )


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between sources on the series they have in common."""
    return quality.source_agreement(inputs.stored_bars(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier trade prices that would distort a bar's high or low."""
    return ticks.price_spikes(read_table(spark, data_dir, "ticks"))


def ticks_asof_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the latest five-minute bar that had closed by the trade time."""
    bars_df = inputs.current_bars(spark, data_dir, FIVE_MINUTES)
    return ticks.with_last_closed_bar(
        read_table(spark, data_dir, "ticks"), bars_df, FIVE_MINUTES
    )
