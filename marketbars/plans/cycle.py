"""Daily incremental load: fetch each series' missing dates, store the bars, write reports and advance watermarks."""

import logging
import math
from collections.abc import Iterator
from dataclasses import KW_ONLY, dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from marketbars.operators import watermarks
from marketbars.operators.blocks import with_row_positions
from marketbars.operators.ranges import (
    split_into_chunks,
    split_multi_range_jobs,
    with_requests,
)
from marketbars.operators.reports import failure_digests
from marketbars.plans.ingest import ingest_wave
from marketbars.plans.lake import Lake
from marketbars.plans.runs import BACKFILL, DAILY, REFETCH, Run, request_digest
from marketbars.schemas import JOB, SERIES
from marketbars.session import checkpoint, run_concurrently
from marketbars.sinks.packets import PacketStore
from marketbars.sources.fetch import SKIPPED_CHUNK_ERROR
from marketbars.sources.vendors import Vendor

log = logging.getLogger(__name__)


@dataclass
class Cycle:
    """A resumable ingestion run over a set of series in a lake.

    A run is identified by its date and its request: the mode, the series or ranges, and the settings. Repeating a
    request on the same day resumes the run at its first incomplete step, or is a no-op if the run has finished.
    A different request, or the same one with `again` set, starts a new run that recomputes the missing ranges. Its
    ID is greater than all earlier run IDs and `after_run_id`.

    Jobs are ordered by series and split into `waves` batches, or more if needed to keep each at roughly
    `wave_requests` requests. Each wave's bars, outcomes, watermarks and progress row are written before the next is
    fetched, so a long crawl's output is usable while it runs and completed waves survive an interruption.
    """

    lake: Lake
    vendor: Vendor
    today: date
    _: KW_ONLY
    backfill_years: int = watermarks.BACKFILL_YEARS
    packets: PacketStore | None = None
    again: bool = False
    after_run_id: int = 0
    waves: int = 1
    wave_requests: int | None = None
    _run: Run = field(init=False, repr=False)

    def __post_init__(self) -> None:
        if self.waves < 1 or self.wave_requests is not None and self.wave_requests < 1:
            raise ValueError(
                "a run needs at least one wave, and a wave at least one request"
            )

    @property
    def run_id(self) -> int:
        """The ID of the most recently started or resumed run."""
        return self._run.run_id

    def run(self, series: DataFrame) -> DataFrame:
        """Load `series` through yesterday and return the job outcomes. The series must be distinct and valid."""
        self.store_pending(series)
        return self.close()

    def run_in_waves(self, series: DataFrame) -> Iterator[DataFrame]:
        """Like `run`, but yield a `wave_report` after each wave, including previously completed waves."""
        self._plan(series, DAILY)
        *earlier_waves, last_wave = self._waves()
        for wave in earlier_waves:
            self._store(wave)
            _commit_wave(self.lake, self._run, wave)
            yield self.wave_report(wave)
        self._store(last_wave)
        self.close()
        yield self.wave_report(last_wave)

    def backfill(self, series: DataFrame) -> DataFrame:
        """Load only the series that have no watermark yet."""
        self.store_pending(series, BACKFILL)
        return self.close()

    def refetch(self, ranges: DataFrame) -> DataFrame:
        """Refetch the given ranges, such as gaps or pre-split history, without advancing watermarks."""
        chunks = checkpoint(split_multi_range_jobs(ranges))
        if self._begin(REFETCH, chunks):
            self._request(chunks.withColumn("origin", lit(None)))
        self._store_all()
        return self.close()

    def store_pending(self, series: DataFrame, mode: str = DAILY) -> None:
        """Run the first phase: everything through writing the last wave's bars, the reports and its outcomes."""
        self._plan(series, mode)
        self._store_all()

    def close(self) -> DataFrame:
        """Run the second phase: advance and export watermarks, write the failure digest and return the outcomes."""
        _close_run(self.lake, self._run)
        return self.lake.outcomes.read(self.run_id)

    def wave_report(self, wave: int) -> DataFrame:
        """Return the current stored state of each job in a wave, with the run's progress as of that wave's end."""
        lake, partition = self.lake, (self.run_id, wave)
        attempts = lake.replies.read(partition).filter(
            col("response_id").isNotNull()
            | ~col("error").eqNullSafe(SKIPPED_CHUNK_ERROR)
        )
        chunk_counts = attempts.groupBy(SERIES).agg(
            count_distinct("chunk_no").cast("int").alias("chunks_asked")
        )
        bar_counts = (
            lake.bars.read(self.run_id)
            .filter(col("wave") == wave)
            .groupBy(SERIES)
            .count()
        )
        jobs = (
            lake.outcomes.read(partition)
            .join(chunk_counts, SERIES)
            .join(bar_counts, SERIES, "left")
        )
        job_stats = jobs.selectExpr(
            *SERIES, "wave", "chunks_asked", "ok", "coalesce(count, 0) AS bars"
        )
        progress = (
            lake.wave_progress.read(partition).drop("run_id", "wave").first().asDict()
        )
        return (
            watermarks.with_watermarks(job_stats, lake.current_watermarks())
            .withColumns(
                {name: lit(count).cast("bigint") for name, count in progress.items()}
            )
            .drop("origin")
        )

    def _begin(self, mode: str, targets: DataFrame) -> bool:
        """Resume or register the run, and return whether its requests still need to be planned."""
        lake = self.lake
        file_format = self.packets and self.packets.file_format
        request_hash = request_digest(targets, self.backfill_years, file_format)
        self._run = lake.runs.begin(
            self.today, mode, request_hash, again=self.again, after=self.after_run_id
        )
        # Commit data stored by interrupted runs first, to avoid fetching it twice.
        for open_run in lake.runs.unclosed():
            if open_run != self._run and (
                stored_waves := lake.outcomes.partitions(open_run.run_id)
            ):
                if stored_waves == lake.requests.partitions(open_run.run_id):
                    _close_run(lake, open_run)
                else:
                    _commit_wave(lake, open_run, stored_waves[-1])
        return not lake.requests.exists(self.run_id)

    def _plan(self, series: DataFrame, mode: str) -> None:
        if self._begin(mode, series.select(*SERIES)):
            pending = watermarks.pending_ranges(
                series, self.lake.current_watermarks(), self.today, self.backfill_years
            )
            chunks = split_into_chunks(pending, "origin")
            self._request(
                chunks.filter("origin = 'none'") if mode == BACKFILL else chunks
            )

    def _request(self, chunks: DataFrame) -> None:
        log.info("run %d: planning", self.run_id)
        run_columns = {
            "run_id": lit(self.run_id),
            "run_day": lit(self.today),
            "wave": lit(0),
        }
        requests, num_waves = (
            with_requests(chunks, self.vendor.lanes).withColumns(run_columns),
            self.waves,
        )
        if num_waves > 1 or self.wave_requests:
            requests = checkpoint(requests.drop("wave"))
            if self.wave_requests:
                num_waves = max(
                    num_waves, math.ceil(requests.count() / self.wave_requests)
                )
            jobs = with_row_positions(
                requests.filter("chunk_no = 0").select(JOB), ["run_id"], SERIES
            )
            requests = requests.join(
                jobs.selectExpr(*JOB, f"int({num_waves} * place div total) AS wave"),
                JOB,
            )
        # If a run is started twice, keep the first plan: the second could reassign a stored job to a later wave.
        self.lake.requests.write(
            requests, [(self.run_id, wave) for wave in range(num_waves)], self.run_id
        )

    def _waves(self) -> list[int]:
        return self.lake.requests.partitions(self.run_id)

    def _store_all(self) -> None:
        for wave in self._waves():
            if wave:
                _commit_wave(self.lake, self._run, wave - 1)
            self._store(wave)

    def _store(self, wave: int) -> None:
        if not self.lake.outcomes.exists((self.run_id, wave)):
            run_concurrently(
                self.lake.spark,
                lambda: self._fetch(wave),
                *([] if wave else [self._seed]),
            )
            log.info("run %d: storing wave %d", self.run_id, wave)
            ingest_wave(
                self.lake,
                self.run_id,
                wave,
                self.packets,
                is_last=wave == self._waves()[-1],
            )

    def _seed(self) -> None:
        """Save an initial watermark for each new series to pin its backfill start date."""
        unseeded = (
            self.lake.requests.read(self.run_id)
            .filter("origin = 'none' AND chunk_no = 0")
            .select(SERIES)
        )
        if not unseeded.isEmpty():
            self.lake.change_watermarks(
                lambda df: watermarks.seed(
                    unseeded, df, self.today, self.backfill_years
                )
            )

    def _fetch(self, wave: int) -> None:
        partition = self.run_id, wave
        if not self.lake.replies.exists(partition):
            log.info("run %d: fetching wave %d", *partition)
            # A literal run date lets a vendor that replays recorded responses prune files from other dates.
            requests = (
                self.lake.requests.read(partition)
                .drop("wave", "origin")
                .withColumn("run_day", lit(self.today))
            )
            responses = self.vendor.replies(
                requests, f"{self.lake.folder}/calls/{self.run_id}/{wave}"
            )
            self.lake.replies.write(
                responses.withColumn("wave", lit(wave)), [partition]
            )


def _commit_wave(lake: Lake, run: Run, wave: int) -> None:
    """Log a stored wave's results and advance its watermarks, then write its progress row.

    Outcomes are written only after their bars, so a watermark never advances past unwritten data.
    """
    partition = run.run_id, wave
    if lake.wave_progress.exists(partition):
        return
    cumulative_outcomes = lake.outcomes.read(run.run_id).filter(col("wave") <= wave)
    agg_exprs = (
        "count(*)",
        "count_if(ok)",
        "count_if(NOT ok)",
        "coalesce(sum(bars), 0)",
        f"any(ok AND wave = {wave})",
    )
    *progress, has_successes = cumulative_outcomes.selectExpr(*agg_exprs).first()
    outcomes = lake.outcomes.read(partition)

    def advance_watermarks() -> None:
        if run.mode != REFETCH and (has_successes or not lake.watermarks.exists()):
            lake.change_watermarks(lambda df: watermarks.advance(df, outcomes))

    run_concurrently(lake.spark, lambda: lake.log_results(outcomes), advance_watermarks)
    progress_df = lake.spark.range(1, numPartitions=1).select(
        *map(lit, (*partition, *progress))
    )
    lake.wave_progress.write(
        progress_df.toDF(*lake.wave_progress.schema.names), [partition]
    )
    log.info(
        "run %d, wave %d: %d jobs done, %d succeeded, %d failed, %d bars",
        *partition,
        *progress,
    )


def _close_run(lake: Lake, run: Run) -> None:
    if lake.runs.is_closed(run):
        return
    log.info("run %d: closing", run.run_id)

    def save_progress() -> None:
        _commit_wave(lake, run, lake.outcomes.partitions(run.run_id)[-1])
        if run.mode != REFETCH:
            lake.progress(run.run_id).write(lake.watermarks.read())

    def save_digest() -> None:
        outcomes = lake.outcomes.read(run.run_id).withColumn("result_id", lit(0))
        lake.digests.write(failure_digests(outcomes), [run.run_id])

    run_concurrently(lake.spark, save_digest, save_progress)
    lake.runs.close(run)
