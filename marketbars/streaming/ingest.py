"""Ingest vendor responses incrementally as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from marketbars.operators.joins import join_on_coarse_keys
from marketbars.operators.outcomes import (
    bars_to_store,
    latest_page_replies,
    job_outcomes,
)
from marketbars.operators.reports import run_reports, run_totals
from marketbars.plans.ingest import run_ids
from marketbars.plans.lake import (
    LANDED_BAR_DDL,
    OUTCOME_DDL,
    QUARANTINE_DDL,
    report_tables,
)
from marketbars.schemas import JOB, SERIES, SERIES_DDL
from marketbars.session import cached, run_concurrently
from marketbars.sinks.tables import KeyedTable, TieredTable
from marketbars.sources.replies import decode_responses
from marketbars.streaming.base import StreamJob


class IncrementalIngest(StreamJob):
    """Stores bars, outcomes, watermarks and per-run `reports` and `totals` from responses arriving in any order.

    Every response is decoded once and stored. A batch re-evaluates only the jobs it contains responses for, so a
    job stays `incomplete`, without bars, until its last chunk arrives, and a later attempt may still
    change its outcome. An outcome's `batch_id` identifies the batch that holds the job's current bars.

    A batch lists and reads responses and outcomes for its own runs only, then compacts the accumulated small
    folders. Other runs' outcomes are read only when it reverts a success, to recompute the series watermark
    without that success.
    """

    def __init__(self, stream: DataFrame, folder: str) -> None:
        super().__init__(stream, folder)
        spark = self.spark
        partitioning = {"partition_by": ["run_id"]}
        response_ddl = f"{decode_responses(stream).schema.toDDL()}, batch_id bigint"
        self._replies = TieredTable(
            spark, f"{folder}/replies", response_ddl, **partitioning
        )
        self._bars = TieredTable(
            spark,
            f"{folder}/bars",
            f"{LANDED_BAR_DDL}, batch_id bigint",
            **partitioning,
        )
        outcome_ddl = f"{OUTCOME_DDL}, takes_back boolean, batch_id bigint"
        self._outcomes = KeyedTable(
            spark, f"{folder}/outcomes", outcome_ddl, JOB, **partitioning
        )
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            QUARANTINE_DDL,
            ["response_id"],
            **partitioning,
        )
        self.watermarks = KeyedTable(
            spark, f"{folder}/watermarks", f"{SERIES_DDL}, last_day date", SERIES
        )
        self.reports, self.totals = report_tables(spark, folder)
        self._appended = self._replies, self._bars, self._outcomes, self.quarantine

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"ingest": self.stream.writeStream.foreachBatch(self.apply)}

    def apply(self, responses: DataFrame, batch_id: int) -> None:
        """Process one batch of responses. Reapplying the last batch, fully or partially, is idempotent."""
        if not (batch_run_ids := run_ids(responses)):
            return
        if not self._outcomes.has_batch(batch_id):
            self._judge(responses, batch_run_ids, batch_id)
        current_outcomes = self._outcomes.read(*batch_run_ids)
        run_concurrently(
            self.spark,
            lambda: self._move_watermarks(
                current_outcomes.filter(col("batch_id") == batch_id)
            ),
            lambda: self.reports.write(run_reports(current_outcomes), batch_run_ids),
            lambda: self.totals.write(run_totals(current_outcomes), batch_run_ids),
            *(table.fold for table in self._appended),
        )

    def _judge(
        self, responses: DataFrame, batch_run_ids: list[int], batch_id: int
    ) -> None:
        def append_batch(table: TieredTable, df: DataFrame) -> None:
            table.append(df.withColumn("batch_id", lit(batch_id)), batch_id)

        append_batch(self._replies, decode_responses(responses))
        run_responses = self._replies.read(*batch_run_ids)
        batch_responses = run_responses.filter(col("batch_id") == batch_id)
        affected_responses = join_on_coarse_keys(
            run_responses, batch_responses.select(*JOB).distinct(), JOB, "left_semi"
        )
        with cached(
            latest_page_replies(affected_responses)
        ) as latest_responses, cached(job_outcomes(latest_responses)) as outcomes:
            run_concurrently(
                self.spark,
                lambda: append_batch(
                    self._bars, bars_to_store(latest_responses, outcomes)
                ),
                lambda: append_batch(
                    self.quarantine,
                    batch_responses.filter("route = 'error'").dropDuplicates(
                        ["response_id"]
                    ),
                ),
            )
            previous_outcomes = self._outcomes.read(*batch_run_ids).selectExpr(
                *JOB, "settled_day AS once_settled"
            )
            reverts_success = expr(
                "once_settled IS NOT NULL AND (settled_day >= once_settled) IS NOT TRUE"
            )
            append_batch(
                self._outcomes,
                outcomes.join(previous_outcomes, JOB, "left").withColumn(
                    "takes_back", reverts_success
                ),
            )

    def _move_watermarks(self, batch_outcomes: DataFrame) -> None:
        def filter_to_affected_series(df: DataFrame) -> DataFrame:
            return df.join(batch_outcomes, SERIES, "left_semi")

        if batch_outcomes.filter("takes_back").isEmpty():
            candidates = batch_outcomes.select(*SERIES, "settled_day").union(
                filter_to_affected_series(self.watermarks.read())
            )
        else:
            candidates = filter_to_affected_series(self.outcomes())
        self.watermarks.upsert(
            candidates.groupBy(*SERIES).agg(F.max("settled_day").alias("last_day"))
        )

    def compact(self) -> None:
        """Compact each run into one folder per table to speed up multi-run reads. Safe while the job is running."""
        run_concurrently(self.spark, *(table.compact for table in self._appended))

    def outcomes(self) -> DataFrame:
        """Return the current outcome of each job."""
        return self._outcomes.read().drop("takes_back")

    def bars(self) -> DataFrame:
        """Return the bars of jobs whose current outcome is a success."""
        # Outcomes are written after their bars, so read them first for a consistent view.
        successes = self.outcomes().filter("ok")
        return (
            self._bars.read()
            .join(successes, [*JOB, "batch_id"], "left_semi")
            .drop("batch_id")
        )

    def read(self) -> DataFrame:
        """Return each series' successful and failed job counts, stored bar count, total volume and watermark."""
        count_exprs = count_if("ok").alias("successes"), count_if(~col("ok")).alias(
            "failures"
        )
        job_counts = self.outcomes().groupBy(*SERIES).agg(*count_exprs)
        bar_totals = (
            self.bars()
            .groupBy(*SERIES)
            .agg(count("*").alias("bars"), F.sum("v").alias("volume"))
        )
        return (
            job_counts.join(bar_totals, SERIES, "left")
            .fillna(0)
            .join(self.watermarks.read(), SERIES, "left")
        )
