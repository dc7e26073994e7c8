"""Reports on completed jobs and vendor API calls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    format_string,
    grouping,
    lit,
    shiftright,
    sort_array,
    struct,
    unix_micros,
    when,
)

from marketbars.functions.days import format_date_range
from marketbars.functions.numbers import floor_div
from marketbars.functions.text import strip_query_strings
from marketbars.operators.blocks import block_offsets
from marketbars.operators.ordered import (
    preceding_frame,
    cumulative_frame,
    top_n_per_key,
)
from marketbars.operators.outcomes import NO_DATA
from marketbars.schemas import JOB, SERIES

_MINUTE_MICROS = 60_000_000


def deduplicate_results(log: DataFrame, *columns: str) -> DataFrame:
    """Select `result_id` and the given columns, removing the exact duplicate rows that the log contains."""
    return log.select("result_id", *columns).distinct()


def run_reports(results: DataFrame) -> DataFrame:
    """Return each run's successful series and its failures with reasons, distinguished by the `report` column."""
    successes = (
        results.filter("ok")
        .select(*JOB)
        .distinct()
        .withColumn("report", lit("success"))
    )
    failures = results.filter("NOT ok").select(
        "run_id",
        lit("failed").alias("report"),
        *SERIES,
        format_date_range("..").alias("date_range"),
        strip_query_strings("reason").alias("reason"),
    )
    return failures.unionByName(successes, allowMissingColumns=True)


def run_totals(results: DataFrame) -> DataFrame:
    """Count each run's successes, failures and bars at three levels: `total`, per `series` and per `lane`."""
    level = (
        when(grouping("ticker") == 0, "series")
        .when(grouping("lane") == 0, "lane")
        .otherwise("total")
    )
    totals = results.groupingSets(
        [["run_id"], JOB, ["run_id", "lane"]], *JOB, "lane"
    ).agg(
        level.alias("level"),
        count_if("ok").alias("successes"),
        count_if(~col("ok")).alias("failures"),
        F.sum(when(col("ok"), col("bars")).otherwise(0)).alias("bars"),
    )
    return totals.filter((col("level") != "lane") | col("lane").isNotNull()).select(
        "run_id", "level", *SERIES, "lane", "successes", "failures", "bars"
    )


def failure_digests(log: DataFrame, *, display_limit: int = 5) -> DataFrame:
    """Summarize each run's failures in one line: the first `display_limit` of them and a count of the rest.

    If only one failure would be omitted, it is listed instead, since it takes no more room than the count.
    """
    failures = deduplicate_results(log.filter("NOT ok"), *JOB, "reason")
    counts = failures.groupBy("run_id").agg(count("*").alias("failures"))
    ranked = top_n_per_key(
        failures, ["run_id"], [*SERIES, "result_id"], display_limit + 1
    ).join(counts, "run_id")
    omitted_count = col("failures") - display_limit
    entry = concat(
        "ticker", lit(": "), coalesce(strip_query_strings("reason"), lit(""))
    )
    entries = sort_array(collect_list(struct("rank", entry.alias("text"))))["text"]
    suffix = when(
        omitted_count > 1, format_string(" (+%d more)", omitted_count)
    ).otherwise("")
    return (
        ranked.filter((col("rank") <= display_limit) | (omitted_count == 1))
        .groupBy("run_id", "failures")
        .agg(concat(array_join(entries, "; "), suffix).alias("digest"))
    )


def failure_streaks(log: DataFrame, *, min_length: int = 3) -> DataFrame:
    """Find streaks of consecutive failures per series. The default `min_length` is longer than a weekend.

    Uses gaps-and-islands grouping: failures in the same streak have the same cumulative success count.
    """
    results = deduplicate_results(
        log.withColumn("no_data", col("reason") == NO_DATA), *JOB, "ok", "no_data"
    )
    results = results.withColumn("id_block", shiftright("result_id", 16))
    block_keys = ["run_id", "id_block"]
    ok = col("ok")
    sort_key = struct("run_id", "result_id")
    block_window = cumulative_frame(
        Window.partitionBy(*SERIES, *block_keys).orderBy("result_id")
    )
    return (
        results.withColumn("successes", count_if(ok).over(block_window))
        .filter(~ok)
        .join(block_offsets(results, SERIES, block_keys, ok), [*SERIES, *block_keys])
        .withColumn("successes", col("offset") + col("successes"))
        .groupBy(*SERIES, "successes")
        .agg(
            F.min(sort_key)["result_id"].alias("first_result_id"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            count("*").alias("failures"),
            count_if("no_data").alias("no_data"),
            (col("successes") == F.max("total")).alias("ongoing"),
        )
        .filter(col("failures") >= min_length)
        .drop("successes")
    )


def lane_pacing(responses: DataFrame, *, min_gap_seconds: int = 12) -> DataFrame:
    """Count calls per run and lane: total, rate-limited, made too soon, and the peak in any 60-second window.

    A call enters the sliding window when it is made and leaves it one minute later. Each clock minute can thus
    be swept independently, using its own calls and the previous minute's, which avoids sorting an entire lane.
    """
    lane_keys = ["run_id", "lane"]
    call_time = col("at")
    is_entry = col("enters")
    calls = responses.select(
        "response_id", *lane_keys, "http_status", unix_micros("received_at").alias("at")
    )
    event_time = when(is_entry, call_time).otherwise(call_time + _MINUTE_MICROS)
    events = (
        calls.distinct()
        .withColumn("enters", explode(lit([False, True])))
        .withColumns(
            {"moment": event_time, "minute": floor_div(event_time, _MINUTE_MICROS)}
        )
    )
    minute_window = Window.partitionBy(*lane_keys, "minute")
    sweep_window = minute_window.orderBy("moment", "enters")
    delta = when(is_entry, 1).otherwise(-1)
    event_stats = events.withColumns(
        {
            "in_last_minute": F.sum(delta).over(cumulative_frame(sweep_window))
            + count_if(~is_entry).over(minute_window),
            "previous_at": coalesce(
                F.max(when(is_entry, call_time)).over(preceding_frame(sweep_window)),
                F.max(when(~is_entry, call_time)).over(minute_window),
            ),
        }
    )
    return (
        event_stats.filter(is_entry)
        .groupBy(*lane_keys)
        .agg(
            count("*").alias("calls"),
            count_if(col("http_status") == 429).alias("rate_limited"),
            count_if(
                call_time - col("previous_at") < min_gap_seconds * 1_000_000
            ).alias("too_soon"),
            F.max("in_last_minute").alias("busiest_minute"),
        )
    )
