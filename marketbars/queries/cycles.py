"""End-to-end runs that replay recorded vendor responses. Each writes to a lake in `out_dir`."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from marketbars.operators.watermarks import BACKFILL_YEARS, with_watermarks
from marketbars.plans.bar_table import BarTable
from marketbars.plans.crawl import CrawlSettings, crawl
from marketbars.plans.cycle import Cycle
from marketbars.plans.ingest import ingest, run_ids
from marketbars.plans.lake import Lake
from marketbars.queries import LAST_RUN_DAY, NEXT_RUN_DAY, inputs
from marketbars.schemas import BAR, JOB, SERIES
from marketbars.session import run_concurrently, resolve_output_folder
from marketbars.sources.tables import read_table
from marketbars.sources.vendors import RecordedVendor


def crawl_from_config(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    today: date = NEXT_RUN_DAY,
    file_format: str = "parquet",
    timespan: str = "minute",
    multiplier: int = 5,
    backfill_years: int = BACKFILL_YEARS,
) -> DataFrame:
    """Validate the settings, resolve the targets, run a cycle, and write packet files, reports and progress."""
    settings = CrawlSettings(
        resolve_output_folder(spark, out_dir),
        today,
        file_format,
        timespan,
        multiplier,
        backfill_years,
    )
    watermarks_df = inputs.saved_watermarks(spark, data_dir)
    return crawl(
        settings,
        inputs.listings(spark, data_dir),
        _build_vendor(spark, data_dir),
        inherited=watermarks_df,
    )


def crawl_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = NEXT_RUN_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Run one daily cycle and return the date range, outcome and new watermark of each pending series."""
    cycle = _build_cycle(spark, data_dir, resolve_output_folder(spark, out_dir), today)
    outcomes_df = cycle.run(inputs.tracked_series(spark, data_dir))
    result_df = with_watermarks(outcomes_df, cycle.lake.current_watermarks())
    return result_df.select(*SERIES, "from_day", "to_day", "ok", "bars", "last_day")


def crawl_in_waves(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = NEXT_RUN_DAY,
    waves: int = 4,
    out_dir: str | None = None,
) -> DataFrame:
    """Run a crawl in batches (waves), storing completed jobs, advancing watermarks and reporting progress after each.

    To exercise recovery, the crawl stops after the first wave and restarts from the state on disk. Returns each job's
    state before the next wave began, with the number of chunks requested and the run's cumulative progress.
    """
    folder = resolve_output_folder(spark, out_dir)
    series_df = inputs.tracked_series(spark, data_dir)
    vendor = RecordedVendor(read_table(spark, data_dir, "bar_responses"), gives_up=True)

    def create_cycle() -> Cycle:
        return Cycle(
            Lake(spark, folder, inputs.saved_watermarks(spark, data_dir)),
            vendor,
            today,
            waves=waves,
        )

    first_wave_df = next(create_cycle().run_in_waves(series_df))
    _, *remaining_wave_dfs = create_cycle().run_in_waves(series_df)
    return reduce(DataFrame.union, remaining_wave_dfs, first_wave_df)


def close_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = NEXT_RUN_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Run one daily cycle and return the progress entries and failure digest it writes for downstream consumers.

    The `output` column identifies the row type. Progress rows have the progress key as `name` and the watermark date
    as `value`. The digest row has the run date as `name` and is present only if a job failed.
    """
    cycle = _build_cycle(spark, data_dir, resolve_output_folder(spark, out_dir), today)
    cycle.run(inputs.tracked_series(spark, data_dir))
    entries_df = cycle.lake.progress(cycle.run_id).read()
    digest_df = cycle.lake.digests.read(cycle.run_id).selectExpr(
        "'digest'", "'all'", f"'{today}'", "digest"
    )
    progress_df = entries_df.selectExpr(
        "'progress' AS output",
        "timeframe",
        "progress_key AS name",
        "string(last_day) AS value",
    )
    return progress_df.union(digest_df)


def refetch_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = LAST_RUN_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Refetch gaps and ranges invalidated by splits, storing the bars as a new run without advancing watermarks.

    Initializes the `current` table from the stored bars if it does not exist. Returns the table after upserting the
    run's bars, which are flagged as `refetched`.
    """
    folder = resolve_output_folder(spark, out_dir)
    stored_df = inputs.stored_bars(spark, data_dir)
    lake = Lake(spark, folder, inputs.saved_watermarks(spark, data_dir))
    vendor = RecordedVendor(read_table(spark, data_dir, "refetch_responses"))
    cycle = Cycle(
        lake, vendor, today, after_run_id=stored_df.agg(F.max("run_id")).first()[0] or 0
    )
    table = BarTable(spark, f"{folder}/current")
    run_concurrently(
        spark,
        lambda: cycle.refetch(inputs.ranges_to_refetch(spark, data_dir, today)),
        lambda: table.exists() or table.replace(inputs.current_bars(spark, data_dir)),
    )
    table.upsert(lake.bars.read(cycle.run_id))
    return table.read().select(
        *SERIES, *BAR, (col("run_id") == cycle.run_id).alias("refetched")
    )


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = NEXT_RUN_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill two years of history for new series, all-or-nothing per series, and return the stored bars."""
    cycle = _build_cycle(spark, data_dir, resolve_output_folder(spark, out_dir), today)
    cycle.backfill(inputs.tracked_series(spark, data_dir))
    return cycle.lake.bars.read(cycle.run_id).select(*SERIES, *BAR)


def daily_gap_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = NEXT_RUN_DAY,
    days: int = 5,
    out_dir: str | None = None,
) -> DataFrame:
    """Run incremental cycles for `days` consecutive days from `today`, each fetching only the data still missing."""
    series_df = inputs.tracked_series(spark, data_dir)
    vendor = _build_vendor(spark, data_dir)
    lake = Lake(
        spark,
        resolve_output_folder(spark, out_dir),
        inputs.saved_watermarks(spark, data_dir),
    )
    for offset in range(days):
        Cycle(lake, vendor, today + timedelta(days=offset)).run(series_df)
    totals_df = (
        lake.outcomes.read()
        .groupBy(*SERIES)
        .agg(
            count("*").alias("jobs"),
            count_if("ok").alias("successes"),
            F.sum("bars").alias("bars"),
        )
    )
    return with_watermarks(
        series_df.join(totals_df, SERIES, "left").fillna(0), lake.current_watermarks()
    ).drop("origin")


def resume_stopped_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = NEXT_RUN_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Simulate a crash between writing bars and committing watermarks, then rerun the cycle twice.

    The reruns use only the state on disk. Returns a per-series summary of the stored bars, which matches that of a
    single uninterrupted cycle.
    """
    folder = resolve_output_folder(spark, out_dir)
    series_df = inputs.tracked_series(spark, data_dir)
    _build_cycle(spark, data_dir, folder, today).store_pending(series_df)
    for _ in range(2):
        _build_cycle(spark, data_dir, folder, today).run(series_df)
    lake = Lake(spark, folder)
    summary_df = (
        lake.bars.read()
        .groupBy(*SERIES)
        .agg(
            count("*").alias("bars"),
            F.sum("v").alias("volume"),
            F.min("t").alias("first_t"),
            F.max("t").alias("last_t"),
        )
    )
    return with_watermarks(summary_df, lake.current_watermarks()).drop("origin")


def ingest_bars(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest landed vendor responses into the bar table, keeping only complete, successful jobs."""
    lake = Lake(spark, resolve_output_folder(spark, out_dir))
    responses_df = read_table(spark, data_dir, "bar_responses")
    ingest(lake, responses_df, run_ids(responses_df))
    return lake.bars.read().select(*JOB, *BAR)


def _build_vendor(spark: SparkSession, data_dir: str) -> RecordedVendor:
    return RecordedVendor(read_table(spark, data_dir, "bar_responses"))


def _build_cycle(spark: SparkSession, data_dir: str, folder: str, today: date) -> Cycle:
    return Cycle(
        Lake(spark, folder, inputs.saved_watermarks(spark, data_dir)),
        _build_vendor(spark, data_dir),
        today,
    )
