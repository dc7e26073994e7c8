"""Jobs that maintain watermarks and plan incremental fetches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketbars.functions.timeframes import Timeframe
from marketbars.operators import coverage, ranges, splits, watermarks
from marketbars.queries import LAST_RUN_DAY, inputs
from marketbars.schemas import SERIES
from marketbars.session import cached, run_concurrently, resolve_output_folder
from marketbars.sinks.json_exports import ProgressExport
from marketbars.sinks.tables import publish, publish_tables
from marketbars.sources.fetch import Pacing
from marketbars.sources.setup_files import (
    decode_progress_files,
    explode_progress_entries,
)
from marketbars.sources.tables import read_table, read_tables


def import_watermarks(
    spark: SparkSession,
    data_dir: str,
    *,
    timeframe: str = "5min",
    out_dir: str | None = None,
) -> DataFrame:
    """Import progress files, with full or legacy keys, into the `watermarks` table.

    Entries with an unparseable date are flagged `unreadable` in that table. Corrupt and missing files are reported
    separately in `unread_files`, partitioned by `state`.
    """
    files = read_table(spark, data_dir, "setup_files").filter("kind = 'progress'")
    folder = resolve_output_folder(spark, out_dir)
    with cached(decode_progress_files(files)) as decoded:
        entries = explode_progress_entries(decoded, Timeframe.parse(timeframe))
        failed_files = decoded.filter("state != 'ok'").drop("entries")
        published, _ = run_concurrently(
            spark,
            lambda: publish(
                entries.withColumn("unreadable", col("last_day").isNull()),
                f"{folder}/watermarks",
            ),
            lambda: publish(failed_files, f"{folder}/unread_files", split_by=["state"]),
        )
    return published.drop("day_text", "unreadable")


def write_watermarks(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export valid watermarks as key-to-date JSON objects per timeframe, and read them back."""
    export = ProgressExport(spark, f"{resolve_output_folder(spark, out_dir)}/progress")
    export.write(inputs.saved_watermarks(spark, data_dir))
    return export.read()


def lookup_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each tracked series' watermark by its full key, falling back to the legacy ticker-only key."""
    return watermarks.with_watermarks(
        inputs.tracked_series(spark, data_dir), inputs.saved_watermarks(spark, data_dir)
    )


def seed_watermarks(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = LAST_RUN_DAY,
    backfill_years: int = watermarks.BACKFILL_YEARS,
    out_dir: str | None = None,
) -> DataFrame:
    """Initialize a watermark for each new target to set the start of its backfill.

    Writes a full snapshot to `watermarks`, and entries with an unparseable date to `quarantine`.
    """
    entries = read_table(spark, data_dir, "progress_entries")
    existing = watermarks.parse_watermark_entries(entries)
    seeded = watermarks.seed(
        inputs.tracked_series(spark, data_dir), existing, today, backfill_years
    )
    folder = resolve_output_folder(spark, out_dir)
    return publish_tables(
        folder, watermarks=seeded, quarantine=watermarks.unreadable_entries(entries)
    )["watermarks"]


def pending_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = LAST_RUN_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the date range still to be fetched for each tracked series.

    Skipped input rows are reported in `invalid_series` and `unreadable_entries`.
    """
    tracked, entries = read_tables(
        spark, data_dir, "tracked_series", "progress_entries"
    )
    publish_tables(
        resolve_output_folder(spark, out_dir),
        invalid_series=watermarks.invalid_series(tracked),
        unreadable_entries=watermarks.unreadable_entries(entries),
    )
    return _load_pending_ranges(spark, data_dir, today)


def split_ranges(
    spark: SparkSession, data_dir: str, *, today: date = LAST_RUN_DAY
) -> DataFrame:
    """Split the pending ranges into chunks within the vendor's limit of 50,000 bars."""
    return ranges.split_into_chunks(_load_pending_ranges(spark, data_dir, today)).drop(
        "chunk_count"
    )


def clamp_unsettled(
    spark: SparkSession, data_dir: str, *, today: date = date(2025, 11, 10)
) -> DataFrame:
    """Clamp the requested chunks to the last settled day."""
    chunks = (
        read_table(spark, data_dir, "bar_responses")
        .select(*SERIES, "from_day", "to_day")
        .distinct()
    )
    return ranges.clamp_to_settled(chunks, today)


def build_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = LAST_RUN_DAY,
    lanes: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the day's vendor requests, distribute them across credentials, and write them to `requests`."""
    requests = ranges.with_requests(split_ranges(spark, data_dir, today=today), lanes)
    folder = resolve_output_folder(spark, out_dir)
    return publish(
        requests.select(*SERIES, "chunk_no", "request", "lane"), f"{folder}/requests"
    )


def estimate_lane_load(
    spark: SparkSession, data_dir: str, *, today: date = LAST_RUN_DAY, lanes: int = 3
) -> DataFrame:
    """Estimate how long the day's requests will take per credential under the vendor's rate limit."""
    requests = ranges.with_requests(split_ranges(spark, data_dir, today=today), lanes)
    return ranges.lane_workloads(requests, Pacing.call_gap)


def advance_watermarks(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge job results into the stored watermarks.

    Writes a new full snapshot to `watermarks`, and exports it as JSON to `progress`.
    """
    folder = resolve_output_folder(spark, out_dir)
    advanced = watermarks.advance(
        inputs.saved_watermarks(spark, data_dir),
        read_table(spark, data_dir, "job_results"),
    )
    snapshot = publish(advanced, f"{folder}/watermarks")
    ProgressExport(spark, f"{folder}/progress").write(snapshot)
    return snapshot


def audit_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile watermarks against stored bars, so that lost watermarks can be rebuilt."""
    bars = read_table(spark, data_dir, "stored_bars")
    return watermarks.audit(
        inputs.tracked_series(spark, data_dir),
        inputs.saved_watermarks(spark, data_dir),
        bars,
    )


def plan_gap_refetch(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Find gaps in stored history, which the watermarks have already passed, and write them to `jobs`."""
    gaps = coverage.missing_ranges(read_table(spark, data_dir, "stored_bars"))
    return publish(gaps, f"{resolve_output_folder(spark, out_dir)}/jobs")


def plan_split_refetch(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = LAST_RUN_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Find stored date ranges invalidated by a later stock split, and write them to `jobs`."""
    stale_ranges = splits.stale_ranges(
        *read_tables(spark, data_dir, "stored_bars", "splits"), today
    )
    return publish(stale_ranges, f"{resolve_output_folder(spark, out_dir)}/jobs")


def plan_refetch_chunks(
    spark: SparkSession, data_dir: str, *, today: date = LAST_RUN_DAY
) -> DataFrame:
    """Merge each series' missing and stale ranges into one job of non-overlapping chunks."""
    return ranges.split_multi_range_jobs(
        inputs.ranges_to_refetch(spark, data_dir, today)
    )


def _load_pending_ranges(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    series = inputs.tracked_series(spark, data_dir)
    return watermarks.pending_ranges(
        series, inputs.saved_watermarks(spark, data_dir), today
    )
