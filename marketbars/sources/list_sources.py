"""Sources for symbol lists and ticker lookups, backed by a live vendor or by its recorded responses."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from marketbars.operators.ordered import latest
from marketbars.operators.ranges import lane_for
from marketbars.session import resolve_output_folder
from marketbars.sources.fetch import (
    FetchRequest,
    Pacing,
    FetchResponse,
    fetch_pages,
    next_listing_page,
    no_next_page,
)
from marketbars.sources.listings import LOAD_KEY, PAGED_KINDS, decode_pages
from marketbars.sources.vendors import NOT_RECORDED, LiveVendor


class ListSource(Protocol):
    """Fetches each row's `request` URL and returns the last attempt for each page, in the format of `fetch_pages`."""

    def pages(self, loads: DataFrame, *, paged: bool) -> DataFrame:
        """Download the given loads. If `paged`, follow next-page links until one is missing or repeats."""

    def lookups(self, symbols: DataFrame) -> DataFrame:
        """Look up each distinct `ticker`."""


@dataclass(frozen=True)
class LiveListSource:
    """Fetches each distinct URL once, even if several configs need it."""

    vendor: LiveVendor

    def pages(self, loads: DataFrame, *, paged: bool) -> DataFrame:
        unique_requests = loads.select(
            "request", lane_for(self.vendor.lanes, "request").alias("lane")
        ).distinct()
        next_link = next_listing_page if paged else no_next_page
        calls = self.vendor.calls(
            unique_requests,
            next_link,
            resolve_output_folder(loads.sparkSession),
            on_loop="stop",
        )
        return loads.join(latest(calls, ["request", "page_no"], ["attempt"]), "request")

    def lookups(self, symbols: DataFrame) -> DataFrame:
        return self.pages(symbols, paged=False)


@dataclass(frozen=True)
class RecordedListSource:
    """Replays the latest matching row of a `listing_pages` or `ticker_lookups` table for each call, without retries."""

    recorded_pages: DataFrame
    recorded_lookups: DataFrame

    def pages(self, loads: DataFrame, *, paged: bool) -> DataFrame:
        recorded = self.recorded_pages.filter(col("kind").isin(*PAGED_KINDS) == paged)
        pages = (
            decode_pages(recorded, *PAGED_KINDS)
            if paged
            else recorded.withColumn("link", _null_string())
        )
        responses = pages.select(
            *LOAD_KEY,
            "cursor_url",
            "link",
            "http_status",
            col("page_id").alias("response_id"),
        )
        return _replay_requests(
            loads, LOAD_KEY, responses, recorded.select("page_id", "body").distinct()
        )

    def lookups(self, symbols: DataFrame) -> DataFrame:
        recorded = self.recorded_lookups.withColumnRenamed("lookup_id", "response_id")
        responses = recorded.drop("body").withColumns(
            {"cursor_url": _null_string(), "link": _null_string()}
        )
        return _replay_requests(
            symbols, ["ticker"], responses, recorded.select("response_id", "body")
        )


def _replay_requests(
    requests: DataFrame, keys: Sequence[str], responses: DataFrame, bodies: DataFrame
) -> DataFrame:
    """Replay requests using only each recorded page's status and link, then join the bodies to the fetched pages."""
    envelope = to_json(struct(col("link").alias("next_url")))
    context = struct(
        "cursor_url", "http_status", envelope.alias("body"), "response_id"
    ).alias("context")
    latest_responses = latest(responses, [*keys, "cursor_url"], ["response_id"]).select(
        *keys, context
    )
    lanes = requests.sparkSession.sparkContext.defaultParallelism
    enriched = requests.withColumn("lane", lane_for(lanes, *keys)).join(
        latest_responses, list(keys), "left"
    )
    no_retry = Pacing(call_gap=0, retry_gap=0, attempts=1)
    calls = fetch_pages(
        enriched,
        _fetch_recorded_by_cursor,
        next_listing_page,
        lanes=lanes,
        pacing=no_retry,
        on_loop="stop",
    )
    return calls.drop("body").join(
        bodies.toDF("response_id", "body"), "response_id", "left"
    )


def _fetch_recorded_by_cursor(call: FetchRequest) -> FetchResponse:
    if call.page_no == 0:
        call.request["context"] = {
            page.pop("cursor_url"): page for page in call.request["context"] if page
        }
    if page := call.request["context"].get(call.url if call.page_no else None):
        return FetchResponse(**page)
    raise ConnectionError(NOT_RECORDED)


def _null_string() -> Column:
    return lit(None).cast("string")
