"""Tests for watermarks, pending ranges, chunking and request planning."""

from datetime import date

import pytest

from marketbars.operators import ranges, watermarks
from marketbars.queries import progress, progress_sql
from marketbars.schemas import SERIES, SERIES_DDL
from tests.support import assert_matches_sql, make_df, values

RANGE_DDL = f"{SERIES_DDL}, from_day date, to_day date"
FULL_KEY = "massive:stocks:A"


def make_watermarks(spark, last_days):
    return watermarks.parse_watermark_entries(
        make_df(
            spark, "progress_entries", [(k, "1d", day) for k, day in last_days.items()]
        )
    )


def make_minute_ranges(spark, *spans):
    rows = [
        {
            "timeframe": "1min",
            "from_day": date(2024, *start),
            "to_day": date(2024, *end),
        }
        for start, end in spans
    ]
    return make_df(spark, RANGE_DDL, rows)


@pytest.mark.parametrize(
    "today, days, expected",
    [
        ("2026-02-26", {}, [("none", "2024-02-26", "2026-02-25")]),
        ("2024-02-29", {}, [("none", "2022-03-01", "2024-02-28")]),
        (
            "2024-01-31",
            {FULL_KEY: "2024-01-29"},
            [("full", "2024-01-30", "2024-01-30")],
        ),
        ("2024-01-31", {FULL_KEY: "2024-01-30"}, []),
        (
            "2024-01-31",
            {FULL_KEY: "2024-01-05", "A": "2024-01-10"},
            [("full", "2024-01-06", "2024-01-30")],
        ),
        (
            "2024-01-31",
            {FULL_KEY: "junk", "A": "2024-01-10"},
            [("legacy", "2024-01-11", "2024-01-30")],
        ),
    ],
)
def test_pending_ranges(spark, today, days, expected):
    series = make_df(spark, "tracked_series", [{}])
    pending = watermarks.pending_ranges(
        series, make_watermarks(spark, days), date.fromisoformat(today)
    )
    assert values(pending, "origin", "string(from_day)", "string(to_day)") == expected


def test_seeding_uses_backfill_years_and_is_idempotent(spark):
    series = make_df(spark, "tracked_series", [{"ticker": "A"}, {"ticker": "B"}])
    seeded = watermarks.seed(
        series, make_watermarks(spark, {"B": "2024-01-10"}), date(2024, 1, 31), years=5
    )
    assert values(seeded.filter("seeded"), "progress_key", "last_day") == [
        (FULL_KEY, date(2019, 1, 30))
    ]
    assert values(
        watermarks.seed(series, seeded.drop("seeded"), date(2024, 6, 1)), "seeded"
    ) == [False, False]


def test_watermarks_advance_monotonically(spark):
    results = make_df(
        spark,
        "job_results",
        [{"ok": True}, {"ok": True, "ticker": "B"}, {"ok": False, "ticker": "C"}],
    )
    advanced = watermarks.advance(
        make_watermarks(spark, {FULL_KEY: "2024-03-01"}), results
    )
    assert values(advanced, "progress_key", "string(last_day)") == [
        (FULL_KEY, "2024-03-01"),
        ("massive:stocks:B", "2024-01-30"),
    ]
    assert values(watermarks.advance(advanced, results), "last_day = previous_day") == [
        True,
        True,
    ]


def test_chunks_cover_range_without_gaps_or_overlaps(spark):
    chunks = ranges.split_into_chunks(make_minute_ranges(spark, ((1, 1), (3, 15))))
    assert values(chunks, "chunk_no", "chunk_count", "from_ms", "to_ms") == [
        (0, 3, 1704067200000, 1707004799999),
        (1, 3, 1707004800000, 1709942399999),
        (2, 3, 1709942400000, 1710547199999),
    ]


@pytest.mark.parametrize("last, count", [((2, 4), 1), ((2, 5), 2), ((1, 1), 0)])
def test_minute_bar_chunks_span_at_most_34_days(spark, last, count):
    assert (
        values(
            ranges.split_into_chunks(make_minute_ranges(spark, ((1, 2), last))),
            "chunk_count",
        )
        == [count] * count
    )


def test_merges_overlapping_and_adjacent_ranges(spark):
    spans = (
        ((1, 1), (1, 9)),
        ((1, 2), (1, 3)),
        ((1, 10), (1, 11)),
        ((1, 13), (1, 13)),
        ((1, 20), (1, 12)),
    )
    merged = ranges.merge_ranges(make_minute_ranges(spark, *spans))
    assert values(merged, "day(from_day)", "day(to_day)") == [(1, 11), (13, 13)]


def test_requests_have_vendor_urls_and_one_lane_per_series(spark, data_dir):
    requests = progress.build_requests(spark, data_dir)
    assert_matches_sql(requests.drop("lane"), progress_sql.REQUEST_URLS, data_dir)
    lanes = requests.select(*SERIES, "lane").distinct()
    assert lanes.count() == lanes.select(*SERIES).distinct().count()

    load = progress.estimate_lane_load(spark, data_dir)
    assert values(load, "lane") == [0, 1, 2]
    assert values(load, "lane", "series") == values(lanes.groupBy("lane").count())
    assert values(load, "lane", "seconds") == values(
        requests.groupBy("lane").count(), "lane", "count * 12"
    )
