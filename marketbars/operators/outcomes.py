"""Deduplicate replies, derive job outcomes and select the bars to store.

A job is one run's fetch of one series. Its date range is split into chunks. A chunk may have several pages, and a
page may have several attempts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketbars.operators.ordered import latest
from marketbars.schemas import JOB
from marketbars.sources.replies import explode_bars

PAGE_KEYS = [*JOB, "chunk_no", "page_no"]
NO_DATA = "no data"
IS_ERROR_REPLY = "route = 'error' AND response_id IS NOT NULL"


def latest_page_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate replies, keeping the latest attempt for each page."""
    return latest(replies, PAGE_KEYS, ["response_id"])


def job_outcomes(latest_replies: DataFrame) -> DataFrame:
    """Aggregate decoded, deduplicated replies into one outcome per job.

    Jobs are all-or-nothing: a job fails on its first error, on a missing chunk, or when it has no bars.
    A delayed chunk loses only its own bars, but `settled_day` stops before it so that it is fetched
    again. A row with a null `response_id` represents a chunk that received no reply.
    """
    agg_exprs = (
        "min(from_day) AS from_day",
        "max(to_day) AS to_day",
        f"min(IF({IS_ERROR_REPLY}, struct(chunk_no, page_no, reason), NULL)).reason AS first_error",
        "count(DISTINCT IF(response_id IS NULL, NULL, chunk_no)) < max(chunk_count) AS incomplete",
        "sum(IF(route = 'accepted', bar_count, 0)) AS bars",
        "min(IF(route = 'skipped', from_day, NULL)) AS first_delayed",
        "min(lane) AS lane",
        "max(received_at) AS finished_at",
    )
    reason = f"coalesce(first_error, CASE WHEN incomplete THEN 'incomplete' WHEN bars = 0 THEN '{NO_DATA}' END)"
    jobs = (
        latest_replies.groupBy(*JOB)
        .agg(*map(expr, agg_exprs))
        .withColumn("reason", expr(reason))
    )
    return jobs.selectExpr(
        *JOB,
        "from_day",
        "to_day",
        "IF(reason IS NULL, coalesce(first_delayed - 1, to_day), NULL) AS settled_day",
        "reason IS NULL AS ok",
        "reason",
        "IF(reason IS NULL, bars, 0) AS bars",
        "IF(reason IS NULL, lane, NULL) AS lane",
        "finished_at",
    )


def bars_to_store(latest_replies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the bars in the accepted replies of successful jobs, with page and position. Duplicates are kept."""
    accepted_replies = latest_replies.filter("route = 'accepted'").join(
        outcomes.filter("ok"), JOB, "left_semi"
    )
    return explode_bars(accepted_replies, PAGE_KEYS)
