"""Data lake tables stored under a deployment's root folder."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from marketbars.operators.blocks import block_offsets
from marketbars.plans.bar_table import LandedBars
from marketbars.plans.runs import RunLog
from marketbars.schemas import BAR, BAR_DDL, CHUNK_DDL, JOB, SERIES, SERIES_DDL, TABLES
from marketbars.session import run_concurrently
from marketbars.sinks.json_exports import ProgressExport
from marketbars.sinks.tables import WRITE_OPTIONS, Table

JOB_DDL = f"run_id bigint, {SERIES_DDL}"
WATERMARK_DDL = "progress_key string, timeframe string, last_day date"
REQUEST_DDL = (
    f"{JOB_DDL}, run_day date, {CHUNK_DDL}, request string, lane bigint, origin string"
)
LANDED_BAR_DDL = f"{JOB_DDL}, chunk_no int, page_no int, position int, {BAR_DDL}"
QUARANTINE_DDL = (
    f"response_id bigint, {JOB_DDL}, chunk_no int, page_no int, http_status int, reason string, "
    "error string, body string"
)
OUTCOME_DDL = (
    f"{JOB_DDL}, from_day date, to_day date, settled_day date, ok boolean, reason string, bars bigint, "
    "lane bigint, finished_at timestamp"
)
REPORT_DDL = (
    f"run_id bigint, report string, {SERIES_DDL}, date_range string, reason string"
)
TOTALS_DDL = f"run_id bigint, level string, {SERIES_DDL}, lane bigint, successes bigint, failures bigint, bars bigint"
PROGRESS_DDL = "run_id bigint, wave int, done bigint, succeeded bigint, failed bigint, total_bars bigint"


def report_tables(spark: SparkSession, folder: str) -> tuple[Table, Table]:
    """Return the `reports` and `totals` tables under `folder`, both partitioned by run."""
    layout = {"split_by": ["report"], "sort_by": ["ticker"], "file_format": "json"}
    reports = Table(
        spark, f"{folder}/reports", REPORT_DDL, partition_by=["run_id"], **layout
    )
    return reports, Table(
        spark, f"{folder}/totals", TOTALS_DDL, partition_by=["run_id"]
    )


class Lake:
    """A deployment's watermarks and the output of all its runs.

    Every table except the watermarks is partitioned by `run_id`, and also by `wave` if it grows during a run, so each
    step appends or overwrites only its own rows. When migrating from another deployment, pass its watermarks as
    `inherited`; they are used until this lake saves its first snapshot.
    """

    def __init__(
        self, spark: SparkSession, folder: str, inherited: DataFrame | None = None
    ) -> None:
        def make_wave_table(name: str, schema: str) -> Table:
            return Table(
                spark, f"{folder}/{name}", schema, partition_by=["run_id", "wave"]
            )

        self.spark = spark
        self.folder = folder
        self.watermarks = Table(spark, f"{folder}/watermarks", WATERMARK_DDL)
        self.requests = make_wave_table("requests", f"{REQUEST_DDL}, wave int")
        self.replies = make_wave_table(
            "replies", f"{TABLES['bar_responses']}, wave int"
        )
        self.quarantine = make_wave_table("quarantine", f"{QUARANTINE_DDL}, wave int")
        self.bars = LandedBars(spark, folder, LANDED_BAR_DDL)
        self.outcomes = make_wave_table("outcomes", f"{OUTCOME_DDL}, wave int")
        self.wave_progress = make_wave_table("wave_progress", PROGRESS_DDL)
        self.reports, self.totals = report_tables(spark, folder)
        digest_ddl = "run_id bigint, failures bigint, digest string"
        self.digests = Table(
            spark,
            f"{folder}/digests",
            digest_ddl,
            partition_by=["run_id"],
            file_format="json",
        )
        self.result_log = f"{folder}/job_results.parquet"
        self.runs = RunLog(spark, f"{folder}/runs")
        self._inherited = inherited

    def progress(self, run_id: int) -> ProgressExport:
        """Return a handle to a run's exported progress files."""
        return ProgressExport(self.spark, f"{self.folder}/progress/{run_id}")

    def log_results(self, outcomes: DataFrame) -> None:
        """Append outcomes to `result_log` as `job_results` rows, for the monitoring streams and run reporting jobs.

        Retrying an interrupted step writes duplicate rows, which readers of that table deduplicate.
        """
        results = outcomes.select(xxhash64(*JOB).alias("result_id"), "*").drop("wave")
        results.write.options(**WRITE_OPTIONS).parquet(
            f"{self.result_log}/delivery={uuid.uuid4()}"
        )

    def compact(self) -> None:
        """Compact existing run output to reduce directory listings. Raw responses are too large to rewrite.

        Safe to call while runs are in progress.
        """
        small_tables = (
            self.requests,
            self.quarantine,
            self.outcomes,
            self.wave_progress,
            self.reports,
            self.totals,
        )
        run_concurrently(
            self.spark,
            lambda: self.bars.compact(
                lambda: [run.run_id for run in self.runs.unclosed()]
            ),
            *(table.compact for table in (*small_tables, self.digests)),
        )

    def change_watermarks(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply `transform` to the current watermarks and save the result, retrying if another run commits first."""
        self.watermarks.update(lambda: transform(self.current_watermarks()))

    def current_watermarks(self) -> DataFrame:
        """Return the latest snapshot, falling back to the inherited watermarks if none has been saved."""
        if self._inherited is None or self.watermarks.exists():
            return self.watermarks.read()
        return self._inherited

    def stored_bars(self) -> DataFrame:
        """Return the bars from all runs in the `stored_bars` input schema that the bar operators expect."""
        landed_bars = self.bars.read()
        page_key = ["chunk_no", "page_no"]
        bars_with_offsets = landed_bars.join(
            block_offsets(landed_bars, JOB, page_key, lit(True)), [*JOB, *page_key]
        )
        return bars_with_offsets.selectExpr(
            *SERIES, *BAR, "run_id", "int(offset + position) AS row_no"
        )
