"""Response sources: a live vendor called through a fetch function, or a recording of its earlier responses."""

import logging
import math
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from marketbars.functions.text import strip_query_strings
from marketbars.operators.ordered import top_n_per_key
from marketbars.operators.outcomes import latest_page_replies
from marketbars.schemas import JOB, SERIES
from marketbars.session import checkpoint
from marketbars.sinks.tables import TieredTable
from marketbars.sources.fetch import (
    CALL_DDL,
    NO_DELAY_PACING,
    SKIPPED_CHUNK_ERROR,
    FetchRequest,
    FetchFunction,
    JobGrouping,
    NextLinkParser,
    LoopPolicy,
    Pacing,
    FetchResponse,
    fetch_pages,
    next_bar_page,
    next_listing_page,
    refuses_bars,
)
from marketbars.sources.replies import decode_responses

log = logging.getLogger(__name__)

MAX_LANES = 1024
NOT_RECORDED = "no recorded reply"


class Vendor(Protocol):
    """A source of bars with a number of `lanes`, one per credential."""

    lanes: int

    def replies(self, requests: DataFrame, staging_dir: str) -> DataFrame:
        """Return at least one row per request in the `bar_responses` schema. `staging_dir` holds intermediate data."""


@dataclass(frozen=True)
class LiveVendor:
    """Calls the vendor API from the executors, with one task per credential.

    A lane may run for hours, so calls are persisted in batches of about `lot_size` requests per lane. An executor
    failure or an interrupted job then loses at most one batch.
    """

    fetch: FetchFunction
    lanes: int
    pacing: Pacing = Pacing()
    lot_size: int = 200

    def __post_init__(self) -> None:
        if not 1 <= self.lanes <= MAX_LANES:
            raise ValueError(f"lanes must be from 1 to {MAX_LANES}, not {self.lanes}")

    def replies(self, requests: DataFrame, staging_dir: str) -> DataFrame:
        """Fetch bars through `calls`. Each job requests its chunks in order and stops at the first failure."""
        jobs = (
            JobGrouping(JOB, "chunk_no", refuses_bars)
            if "chunk_no" in requests.columns
            else None
        )
        return self.calls(requests, next_bar_page, staging_dir, jobs=jobs)

    def calls(
        self,
        requests: DataFrame,
        next_link: NextLinkParser,
        staging_dir: str,
        on_loop: LoopPolicy = "fail",
        jobs: JobGrouping | None = None,
    ) -> DataFrame:
        """Fetch the requests not yet in `staging_dir` and return all calls stored there. Requests must be distinct."""
        options = {
            "lanes": self.lanes,
            "pacing": self.pacing,
            "on_loop": on_loop,
            "jobs": jobs,
        }
        schema = f"{requests.schema.toDDL()}, lot bigint, {CALL_DDL}"
        # Append batches so that restarting the same run cannot overwrite calls that were already persisted.
        staging_table = TieredTable(requests.sparkSession, staging_dir, schema)
        first_batch_id = len(staging_table.parts())
        pending = checkpoint(
            requests.join(staging_table.read(), requests.columns, "left_anti")
        )
        num_batches = math.ceil(pending.count() / (self.lanes * self.lot_size))
        for batch_id in range(first_batch_id, first_batch_id + num_batches):
            batch = pending.filter(
                pmod(F.hash(*jobs.key if jobs else ["request"]), lit(num_batches))
                == batch_id - first_batch_id
            )
            staging_table.append(
                fetch_pages(
                    batch.withColumn("lot", lit(batch_id)),
                    self.fetch,
                    next_link,
                    **options,
                )
            )
            log.info("landed lot %d in %s", batch_id, staging_dir)
        # Calls within a lane are sequential, so timestamp and lane uniquely identify a call.
        return staging_table.read().withColumn(
            "response_id", unix_micros("received_at") * MAX_LANES + col("lane")
        )


@dataclass(frozen=True)
class RecordedVendor:
    """Serves responses from a `bar_responses` or `refetch_responses` table to replay past runs without API calls.

    With `gives_up`, a job skips all chunks after the first missing or failed response, as with a live vendor.
    """

    recording: DataFrame
    lanes: int = 3
    gives_up: bool = False

    def replies(self, requests: DataFrame, staging_dir: str) -> DataFrame:
        """Look up responses by chunk, and by run day if recorded. Unmatched requests get a row with no response."""
        if not self.gives_up:
            return self._answered(requests)
        non_final_responses = latest_page_replies(
            self._answered(requests.filter("chunk_no < chunk_count - 1"))
        )
        first_failures = (
            decode_responses(non_final_responses)
            .filter("route = 'error'")
            .groupBy(JOB)
            .agg(F.min("chunk_no").alias("failed_at"))
        )
        joined = checkpoint(requests.join(first_failures, JOB, "left"))
        is_skipped = expr("(chunk_no > failed_at) IS TRUE")
        skipped = joined.filter(is_skipped).withColumns(
            {"page_no": lit(0), "error": lit(SKIPPED_CHUNK_ERROR)}
        )
        return (
            self._answered(joined.filter(~is_skipped))
            .unionByName(skipped, allowMissingColumns=True)
            .drop("failed_at")
        )

    def _answered(self, requests: DataFrame) -> DataFrame:
        join_keys = [
            name
            for name in ("run_day", *SERIES, "from_day", "to_day")
            if name in self.recording.columns
        ]
        responses = self.recording.drop("run_id", "chunk_no", "chunk_count", "lane")
        error = when(col("response_id").isNull(), NOT_RECORDED).otherwise(
            strip_query_strings("error")
        )
        return requests.join(responses, join_keys, "left").withColumns(
            {"page_no": coalesce("page_no", lit(0)), "error": error}
        )


def replay_calls(recording: DataFrame, pacing: Pacing = NO_DELAY_PACING) -> DataFrame:
    """Replay recorded requests call by call to evaluate a retry policy against the recorded responses.

    Bodies are validated in the scan stage. Each lane's task receives only their envelopes, at most one per page and
    attempt, and the bodies are joined back afterwards. A recording is finite, so repeated links are followed.
    """
    request_key = [*JOB, "chunk_no"]
    request_lanes = recording.groupBy(*request_key).agg(F.min("lane").alias("lane"))
    envelope = expr("IF(well_formed, to_json(struct(link AS next_url)), NULL)")
    envelopes = (
        decode_responses(recording)
        .withColumn("body", envelope)
        .select(*request_key, "page_no", *FetchResponse._fields)
    )
    page_attempts = top_n_per_key(
        envelopes.distinct(),
        [*request_key, "page_no"],
        ["response_id"],
        pacing.attempts,
    )
    requests = page_attempts.join(request_lanes, request_key).select(
        *request_key,
        "lane",
        concat_ws("/", *request_key).alias("request"),
        struct("page_no", "rank", *FetchResponse._fields).alias("context"),
    )
    num_tasks = recording.sparkSession.sparkContext.defaultParallelism
    calls = fetch_pages(
        requests,
        _fetch_recorded,
        next_listing_page,
        lanes=num_tasks,
        pacing=pacing,
        on_loop="follow",
    )
    return calls.drop("body").join(
        recording.select("response_id", "body").distinct(), "response_id", "left"
    )


def _fetch_recorded(call: FetchRequest) -> FetchResponse:
    for row in call.request["context"]:
        if row["page_no"] == call.page_no:
            return FetchResponse(*(row[name] for name in FetchResponse._fields))
    raise ConnectionError(NOT_RECORDED)
