"""Tests for job side outputs, such as quarantined rows and error reports. The invalid inputs are synthetic."""

import json
import math
from datetime import date
from pathlib import Path

import pytest

from marketbars.queries import bars, progress, runs, universe
from tests.support import DAY, values


@pytest.fixture
def written(spark, out_dir):
    """Return a function that reads selected columns from a job's Parquet output."""
    return lambda table_name, *columns: values(
        spark.read.parquet(f"{out_dir}/{table_name}"), *columns
    )


def make_listing_page(page_id, kind, subject, body=None, http_status=200):
    return {
        "page_id": page_id,
        "kind": kind,
        "subject": subject,
        "body": body,
        "http_status": http_status,
    }


def test_resolve_targets_reports_excluded_symbols_groups_and_configs(run, written):
    specs = [
        {
            "spec_id": 1,
            "group_names": ["sp500", "russell2000"],
            "tickers": ["b", "c", "d"],
            "must_validate": True,
        },
        {"spec_id": 2, "config_id": 2, "group_names": ["ftse"], "tickers": ["A"]},
        {"spec_id": 3, "config_id": 3, "tickers": [" "]},
        {"spec_id": 4, "config_id": 4, "tickers": ["A"], "enabled": None},
    ]
    pages = [
        make_listing_page(1, "csv", "sp500", "Symbol\nA\nB"),
        make_listing_page(2, "etf", "IWM", http_status=403),
    ]
    lookups = [
        (1, "B", 404, None),
        (2, "C", 200, '{"status": "OK", "results": {"active": true}}'),
    ]
    targets = run(
        universe.resolve_targets,
        asset_specs=specs,
        listing_pages=pages,
        ticker_lookups=lookups,
    )
    assert values(targets, "progress_key") == ["massive:stocks:A", "massive:stocks:C"]
    assert written("removed_symbols", "ticker", "reason") == [
        ("B", "not found"),
        ("D", "no lookup"),
    ]
    assert written("skipped_groups", "group_name") == ["russell2000"]
    assert written("failed_configs", "config_id", "reason") == [
        (2, "spec 2: cannot load group ftse"),
        (3, "spec 3: no symbols"),
        (4, "nothing enabled"),
    ]


def test_listing_requests_are_deduplicated_and_use_paid_sources_as_fallback(run):
    specs = [
        {
            "spec_id": 1,
            "group_names": ["sp500"],
            "tickers": ["x:a b"],
            "must_validate": True,
        },
        {
            "spec_id": 2,
            "config_id": 2,
            "group_names": ["sp500", "all", "ftse"],
            "asset_class": "forex",
        },
    ]
    pages = [make_listing_page(1, "csv", "sp500", "Symbol\nA")]
    requests = run(
        universe.plan_listing_requests, asset_specs=specs, listing_pages=pages
    )
    assert values(requests, "kind", "substring_index(request, '/', -1)", "configs") == [
        ("catalog", "tickers?market=fx&active=true&limit=1000&order=asc", 1),
        ("csv", "constituents.csv", 2),
        ("etf", "constituents?ticker=SPY", 1),
        ("lookup", "X:A%20B", 1),
    ]


def test_single_failed_page_fails_entire_load(run, written):
    valid_body = json.dumps({"results": [{"ticker": "a", "active": True}]})
    bodies = [("crypto", valid_body), ("fx", valid_body), ("fx", valid_body[:-1])]
    pages = [
        make_listing_page(page_id, "catalog", market, body)
        for page_id, (market, body) in enumerate(bodies)
    ]
    assert values(
        run(universe.scan_catalog, listing_pages=pages), "market", "ticker"
    ) == [("crypto", "A")]
    assert written("failed_loads", "subject", "page_id", "failure") == [
        ("fx", 2, "malformed body")
    ]


def test_failed_pages_are_reported_once(run, written):
    pages = [
        make_listing_page(1, "csv", "sp500", "Name\nA"),
        make_listing_page(2, "csv", "sp500", "Symbol\nA", 404),
    ]
    assert run(universe.read_constituent_csv, listing_pages=pages * 2).isEmpty()
    assert written("failed_pages", "page_id", "failure") == [
        (1, "no symbol column"),
        (2, "HTTP status 404"),
    ]


def test_corrupt_progress_files_and_unparseable_dates_are_flagged(run, written):
    contents = ['{"A": "2024-01-01", "B": "soon"}', "", None]
    run(
        progress.import_watermarks,
        setup_files=[(n, "progress", "p", text) for n, text in enumerate(contents)],
    )
    assert written("unread_files", "file_id", "state") == [
        (1, "corrupt"),
        (2, "missing"),
    ]
    assert written("watermarks", "ticker", "unreadable") == [("A", False), ("B", True)]


def test_planning_reports_invalid_series_and_unparseable_entries(run, written):
    run(
        progress.pending_ranges,
        tracked_series=[{}, {"timeframe": "1D"}],
        progress_entries=[("A", "1d", "n/a")],
    )
    assert written("invalid_series", "timeframe") == ["1D"]
    assert written("unreadable_entries", "last_day") == ["n/a"]


def test_validation_writes_each_bar_once_as_good_or_quarantined(run, written):
    run(
        bars.validate_bars,
        stored_bars=[{"t": 86_400_000}, {"t": 0, "v": -1, "row_no": 1}] * 2,
    )
    assert written("bars", "verdict", "faults") == [
        ("good", ""),
        ("quarantined", "time,volume"),
    ]


def test_panel_applies_source_priority_forward_fills_and_quarantines_invalid_bars(
    run, written
):
    def make_bar(day, price, **overrides):
        return (
            {"t": day * DAY, "row_no": day} | dict.fromkeys("ohlc", price) | overrides
        )

    market_bars = [
        make_bar(day, 1.0, ticker=ticker) for day in (1, 2, 3, 5) for ticker in "BC"
    ]
    target_bars = [
        make_bar(1, 8.0),
        make_bar(1, 9.0, source="alt"),
        make_bar(2, 7.0, h=1.0),
        make_bar(5, 3.0, source="zed"),
    ]
    split = {"split_id": 1, "ex_day": date(1970, 1, 4), "ratio": 2.0}
    panel = run(
        bars.publish_daily_panel, stored_bars=market_bars + target_bars, splits=[split]
    )
    assert values(
        panel.filter("ticker = 'A'"), "unix_date(day)", "source", "c", "v", "filled"
    ) == [
        (1, "massive", 4.0, 2.0, False),
        (2, "massive", 4.0, 0.0, True),
        (3, "massive", 4.0, 0.0, True),
        (5, "zed", 3.0, 1.0, False),
    ]
    assert written("quarantine", "c", "faults") == [(7.0, "range")]
    assert set(
        values(run(bars.publish_daily_panel, stored_bars=market_bars), "ticker")
    ) == {"B", "C"}
    assert panel.count() == 12


def test_run_report_redacts_credentials(run, out_dir):
    reason = 'Get "https://vendor.example/bars?apiKey=made-up": refused'
    run(
        runs.write_run_report,
        job_results=[{"result_id": 1, "ok": False, "reason": reason}],
    )
    (report,) = Path(out_dir).glob("reports/*/run_id=1/report=failed/*.json")
    assert (
        json.loads(report.read_text())["reason"]
        == 'Get "https://vendor.example/bars": refused'
    )
