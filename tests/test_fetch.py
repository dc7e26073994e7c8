"""Tests for retries, pagination, rate limiting and credentials. All hosts and API keys are fake."""

import io
import json
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext

from marketbars.sources.fetch import (
    NO_DELAY_PACING,
    FetchRequest,
    Pacing,
    FetchResponse,
    fetch_pages,
    next_bar_page,
)
from marketbars.sources.http import HttpFetch
from marketbars.sources.vendors import LiveVendor
from tests.support import make_df, values


def make_page_response(next_url=None, status="OK"):
    return FetchResponse(200, json.dumps({"status": status, "next_url": next_url}))


def calls(spark, responses_by_url, *urls, pacing=NO_DELAY_PACING):
    """Fetch URLs on a single lane from a fake vendor that returns each URL's stubbed responses in order."""

    def fetch(request):
        if request.url not in responses_by_url:
            raise ConnectionError(
                f'Get "https://vendor.example/{request.url}?apiKey=made-up": refused'
            )
        return responses_by_url[request.url][request.attempt - 1]

    requests = make_df(spark, "request string, lane bigint", [(url, 0) for url in urls])
    return fetch_pages(requests, fetch, next_bar_page, lanes=1, pacing=pacing)


def test_retries_only_transient_errors(spark):
    responses_by_url = {
        "slow": [FetchResponse(429), FetchResponse(200, "{"), make_page_response()],
        "gone": [FetchResponse(404), make_page_response()],
        "busy": [FetchResponse(429)] * 9,
    }
    assert values(
        calls(spark, responses_by_url, *responses_by_url),
        "request",
        "attempt",
        "retryable",
    ) == [
        *(("busy", attempt, True) for attempt in (1, 2, 3)),
        ("gone", 1, False),
        *(("slow", attempt, attempt < 3) for attempt in (1, 2, 3)),
    ]


def test_follows_next_url_only_from_accepted_pages(spark):
    responses_by_url = {
        "a": [make_page_response("b")],
        "b": [make_page_response("c", status="DELAYED")],
        "c": [make_page_response()],
    }
    assert values(calls(spark, responses_by_url, "a"), "page_no", "cursor_url") == [
        (0, None),
        (1, "b"),
    ]


def test_pagination_loop_ends_with_error(spark):
    responses = calls(
        spark, {"a": [make_page_response("b")], "b": [make_page_response("b")] * 3}, "a"
    )
    assert values(responses, "page_no", "error")[-1] == (
        1,
        "next-page links form a loop",
    )


def test_api_key_in_next_url_is_sent_but_stripped_from_cursor_url(spark):
    responses_by_url = {
        "a": [make_page_response("b?apiKey=made-up&cursor=2")],
        "b?apiKey=made-up&cursor=2": [make_page_response()],
    }
    assert values(calls(spark, responses_by_url, "a"), "cursor_url", "http_status") == [
        (None, 200),
        ("b?cursor=2", 200),
    ]


def test_transport_errors_are_recorded_without_query_string(spark):
    error = 'ConnectionError: Get "https://vendor.example/down": refused'
    assert (
        values(calls(spark, {}, "down"), "http_status", "error") == [(None, error)] * 3
    )


def test_lane_sleeps_after_each_request_and_backs_off_before_retry(spark, tmp_path):
    log_path = tmp_path / "rests"

    def record_sleep(seconds):
        with log_path.open("a") as file:
            file.write(f"{seconds:g} ")

    calls(
        spark,
        {
            "a": [FetchResponse(429), make_page_response("b")],
            "b": [make_page_response()],
        },
        "a",
        pacing=Pacing(sleep=record_sleep),
    ).collect()
    assert log_path.read_text().split() == ["15", "12", "12"]


def test_each_lane_runs_in_separate_task(spark):
    requests = make_df(
        spark, "request string, lane bigint", [(str(i), i % 3) for i in range(30)]
    )
    responses = fetch_pages(
        requests,
        lambda _: FetchResponse(404, str(TaskContext.get().partitionId())),
        next_bar_page,
        lanes=3,
        pacing=NO_DELAY_PACING,
    )
    assert set(values(responses, "lane", "body")) == {(0, "0"), (1, "1"), (2, "2")}


def test_api_key_is_sent_only_to_vendor_host_and_not_in_url():
    sent_requests = []

    def open_url(request, timeout):
        sent_requests.append((request.full_url, request.get_header("Authorization")))
        if "lists.example" in request.full_url:
            raise HTTPError(request.full_url, 403, "Forbidden", {}, io.BytesIO(b"no"))
        return addinfourl(io.BytesIO(b"{}"), {}, request.full_url, 200)

    fetch = HttpFetch(
        "https://vendor.example", ("made-up-0", "made-up-1"), open_url=open_url
    )
    assert fetch(FetchRequest("/bars?sort=asc", {"lane": 1}, 0, 1)) == FetchResponse(
        200, "{}"
    )
    assert fetch(
        FetchRequest("https://lists.example/a.csv", {"lane": 0}, 0, 1)
    ) == FetchResponse(403, "no")
    assert sent_requests == [
        ("https://vendor.example/bars?sort=asc", "Bearer made-up-1"),
        ("https://lists.example/a.csv", None),
    ]
    assert "made-up" not in repr(fetch)
    with pytest.raises(ValueError):
        fetch(FetchRequest("file:///etc/hostname", {"lane": 0}, 0, 1))


def test_live_vendor_sends_each_request_once_across_batches_restarts_and_reads(
    spark, tmp_path, out_dir
):
    def fetch(request):
        (tmp_path / request.url).touch(exist_ok=False)
        return FetchResponse(200, "{}")

    requests = make_df(
        spark, "request string, lane bigint", [(str(i), i % 2) for i in range(7)]
    )
    LiveVendor(fetch, 2, NO_DELAY_PACING).replies(
        requests.filter("request < '2'"), out_dir
    )
    responses = LiveVendor(fetch, 2, NO_DELAY_PACING, lot_size=2).replies(
        requests, out_dir
    )
    assert values(responses, "request", "error", "lot > 0") == [
        (str(i), None, i >= 2) for i in range(7)
    ]
    assert set(values(responses, "lot")) == {0, 1, 2}
    assert len(set(values(responses, "response_id"))) == 7
