"""Tests for jobs, cycles, recovery and config-driven crawls. The vendor and its API keys are fake."""

import json
from datetime import date
from functools import partial
from importlib.util import find_spec
from pathlib import Path

import pytest

from marketbars import cli
from marketbars.config import load_config
from marketbars.plans.crawl import CrawlSettings
from marketbars.plans.cycle import Cycle
from marketbars.plans.lake import WATERMARK_DDL, Lake
from marketbars.queries.runs import run_summary
from marketbars.schemas import SERIES_DDL
from marketbars.session import run_concurrently
from marketbars.sources.fetch import NO_DELAY_PACING, FetchResponse
from marketbars.sources.vendors import LiveVendor
from marketbars.streaming.base import read_landing_stream
from marketbars.streaming.monitoring import RunProgress
from tests.support import make_df, epoch_millis, values

TODAY = date(2024, 1, 31)

needs_yaml = pytest.mark.skipif(
    find_spec("yaml") is None, reason="config files need PyYAML"
)


def job(ticker, *chunks, chunk_count=2):
    """Build a job's response rows from (status, bar count) pairs, one per ten-day chunk."""
    return [
        {
            "ticker": ticker,
            "response_id": chunk_no,
            "chunk_no": chunk_no,
            "chunk_count": chunk_count,
            "from_day": date(2024, 1, chunk_no * 10 + 1),
            "to_day": date(2024, 1, chunk_no * 10 + 10),
            "body": json.dumps({"status": status, "results": [{"t": 1}] * bar_count}),
        }
        for chunk_no, (status, bar_count) in enumerate(chunks)
    ]


def make_logging_fetch(log_path: Path):
    """Build a fake fetch that logs each URL and returns one bar at the start of each range, or a 404 for GONE."""

    def fetch(request):
        with log_path.open("a") as file:
            file.write(f"{request.url}\n")
        if "GONE" in request.url or "wikipedia" in request.url:
            return FetchResponse(404)
        if request.url.endswith(".csv"):
            return FetchResponse(200, "Symbol,Name\nfree,x\n")
        if "constituents" in request.url:
            ticker, next_url = (
                ("HELD2", None)
                if request.page_no
                else ("HELD1", "/constituents?cursor=2")
            )
            return FetchResponse(
                200, json.dumps({"results": [{"ticker": ticker}], "next_url": next_url})
            )
        results = (
            {"active": True}
            if "/tickers/" in request.url
            else [{"t": int(request.url.split("/")[-2]), "c": 1}]
        )
        return FetchResponse(200, json.dumps({"status": "OK", "results": results}))

    return fetch


@pytest.mark.parametrize(
    "failing_table", ["requests", "replies", "bars", "reports", "outcomes"]
)
def test_cycle_resumes_after_failed_write_without_duplicate_requests(
    spark, out_dir, tmp_path, failing_table
):
    log_path = tmp_path / "calls"
    series = make_df(spark, "tracked_series", [{"ticker": "A"}, {"ticker": "GONE"}])
    initial_watermarks = make_df(
        spark,
        WATERMARK_DDL,
        [(ticker, "1d", date(2024, 1, 20)) for ticker in ("A", "GONE")],
    )

    def make_cycle():
        return Cycle(
            Lake(spark, out_dir, initial_watermarks),
            LiveVendor(make_logging_fetch(log_path), 2, NO_DELAY_PACING),
            TODAY,
        )

    def failing_write(*_):
        raise OSError("disk full")

    failing_cycle = make_cycle()
    getattr(failing_cycle.lake, failing_table).write = failing_write
    with pytest.raises(OSError, match="disk full"):
        failing_cycle.run(series)
    assert values(make_cycle().lake.current_watermarks()) == values(initial_watermarks)

    for _ in range(2):
        cycle = make_cycle()
        assert values(cycle.run(series), "ticker", "ok") == [
            ("A", True),
            ("GONE", False),
        ]
        assert values(cycle.lake.bars.read(), "ticker", "t") == [
            ("A", epoch_millis("2024-01-21"))
        ]
        watermarks = values(
            cycle.lake.current_watermarks(), "progress_key", "day(last_day)"
        )
        assert watermarks == [("A", 20), ("GONE", 20), ("massive:stocks:A", 30)]
    assert len(log_path.read_text().splitlines()) == 2


@pytest.fixture
def cycle(spark, out_dir, tmp_path):
    """Return a factory for cycles that see only the state earlier cycles persisted to the output directory."""
    vendor = LiveVendor(make_logging_fetch(tmp_path / "calls"), 1, NO_DELAY_PACING)
    return lambda **options: Cycle(
        Lake(spark, out_dir), vendor, TODAY, backfill_years=1, **options
    )


@pytest.fixture
def holes(spark):
    rows = [
        {"from_day": date(2024, 1, start_day), "to_day": date(2024, 1, start_day + 1)}
        for start_day in (2, 3, 10)
    ]
    return make_df(spark, f"{SERIES_DDL}, from_day date, to_day date", rows)


def make_tracked_series(spark, *tickers, timeframe="1d"):
    return make_df(
        spark,
        "tracked_series",
        [{"ticker": ticker, "timeframe": timeframe} for ticker in tickers],
    )


def test_refetch_is_idempotent_and_does_not_advance_watermarks(cycle, holes):
    for _ in range(2):
        assert values(cycle(after_run_id=10**12).refetch(holes), "run_id", "ok") == [
            (10**12 + 1, True)
        ]
    assert values(cycle().lake.bars.read(), "t") == [
        epoch_millis("2024-01-02"),
        epoch_millis("2024-01-10"),
    ]
    assert not cycle().lake.watermarks.exists()


def test_distinct_requests_on_same_day_get_separate_runs(spark, cycle, holes):
    def collect_jobs(outcomes):
        return values(outcomes, "run_id % 100", "ticker", "timeframe")

    assert collect_jobs(cycle().backfill(make_tracked_series(spark, "A", "GONE"))) == [
        (0, "A", "1d"),
        (0, "GONE", "1d"),
    ]
    assert collect_jobs(cycle().run(make_tracked_series(spark, "A", "GONE"))) == [
        (1, "GONE", "1d")
    ]
    assert collect_jobs(
        cycle().run(make_tracked_series(spark, "A", timeframe="1h"))
    ) == [(2, "A", "1h")]
    assert collect_jobs(cycle().run(make_tracked_series(spark, "A", "B"))) == [
        (3, "B", "1d")
    ]
    assert collect_jobs(cycle().refetch(holes)) == [(4, "A", "1d")]
    assert collect_jobs(cycle().run(make_tracked_series(spark, "GONE", "A"))) == [
        (1, "GONE", "1d")
    ]
    assert values(cycle().lake.bars.read(), "run_id % 100") == [0, 2, 3, 4, 4]


def test_run_with_unchanged_watermarks_writes_progress_and_digest_but_no_snapshot(
    spark, cycle, out_dir
):
    series = make_tracked_series(spark, "A", "GONE")
    cycle().run(series)
    snapshots = set(Path(out_dir, "watermarks").iterdir())
    retry = cycle(again=True)
    assert values(retry.run(series), "ticker") == ["GONE"]
    assert set(Path(out_dir, "watermarks").iterdir()) == snapshots
    retry.lake.compact()
    assert values(retry.lake.digests.read(retry.run_id), "digest") == [
        "GONE: API status 404"
    ]
    assert values(retry.lake.progress(retry.run_id).read()) == [
        ("massive:stocks:A", "1d", date(2024, 1, 30)),
        ("massive:stocks:GONE", "1d", date(2023, 1, 30)),
    ]


def test_bars_from_interrupted_run_are_not_refetched(spark, cycle):
    cycle().store_pending(make_tracked_series(spark, "A"))
    assert values(cycle().run(make_tracked_series(spark, "A", "B")), "ticker") == ["B"]


def test_concurrent_cycles_do_not_duplicate_bars_or_lose_watermarks(spark, cycle):
    run_concurrently(
        spark,
        *(
            partial(cycle().run, make_tracked_series(spark, *tickers))
            for tickers in ("AB", "AB", "C")
        ),
    )
    lake = cycle().lake
    assert (
        values(lake.bars.read(), "ticker")
        == values(lake.outcomes.read(), "ticker")
        == ["A", "B", "C"]
    )
    assert values(lake.watermarks.read(), "last_day") == [date(2024, 1, 30)] * 3
    assert len(lake.runs.all()) == 2 and not lake.runs.unclosed()


def test_crawl_interrupted_after_wave_is_queryable_and_resumes_without_duplicate_requests(
    spark, cycle, tmp_path
):
    series = make_tracked_series(spark, "A", "GONE", "H", "I", "J")
    first_wave = next(cycle(wave_requests=2).run_in_waves(series))
    assert values(first_wave, "ticker", "bars", "year(last_day)", "done") == [
        ("A", 1, 2024, 2),
        ("GONE", 0, 2023, 2),
    ]
    lake = cycle().lake
    assert (
        values(lake.bars.read(), "ticker") == ["A"]
        and len((tmp_path / "calls").read_text().splitlines()) == 2
    )
    assert (
        values(lake.wave_progress.read().drop("run_id")) == [(0, 2, 1, 1, 1)]
        and not lake.reports.exists()
    )
    monitor = RunProgress(
        read_landing_stream(spark, lake.result_log, "job_results"),
        f"{tmp_path}/monitor",
    )
    monitor.catch_up()
    assert values(monitor.read(), "done", "failed", "bars")[-1] == (2, 1, 1)

    lake.compact()
    assert values(cycle().run(series), "wave") == [0, 0, 1, 1, 2]
    assert values(lake.bars.read(), "ticker") == ["A", "H", "I", "J"]
    assert len((tmp_path / "calls").read_text().splitlines()) == 5
    assert values(lake.wave_progress.read(), "done", "total_bars") == [
        (2, 1),
        (4, 3),
        (5, 4),
    ]
    assert values(lake.reports.read(), "report") == ["failed", *["success"] * 4]
    assert values(run_summary(spark, lake.folder)) == values(lake.totals.read())


def test_live_job_stops_fetching_after_first_failed_chunk(spark, out_dir):
    def fetch(fetch_request):
        should_fail = (
            fetch_request.request["ticker"] == "BAD"
            and fetch_request.request["chunk_no"] == 2
        )
        return FetchResponse(
            200,
            json.dumps(
                {"status": "ERROR" if should_fail else "OK", "results": [{"t": 1}]}
            ),
        )

    cycle = Cycle(
        Lake(spark, out_dir),
        LiveVendor(fetch, 1, NO_DELAY_PACING, lot_size=12),
        TODAY,
        backfill_years=1,
    )
    (jobs,) = cycle.run_in_waves(
        make_tracked_series(spark, "BAD", "GOOD", timeframe="1min")
    )
    assert values(jobs, "ticker", "chunks_asked", "bars") == [
        ("BAD", 3, 0),
        ("GOOD", 11, 11),
    ]
    assert values(cycle.lake.quarantine.read(), "chunk_no", "reason") == [
        (2, "API status not OK: ERROR")
    ]
    assert values(
        cycle.lake.reports.read().filter("report = 'failed'"), "date_range"
    ) == ["2023-01-31..2024-01-30"]


@pytest.mark.parametrize(
    "bad",
    [
        {"file_format": "xml"},
        {"timespan": "s"},
        {"multiplier": 0},
        {"backfill_years": 0},
    ],
)
def test_rejects_invalid_settings(out_dir, bad):
    with pytest.raises(ValueError):
        CrawlSettings(out_dir, TODAY, **bad)


@needs_yaml
@pytest.mark.parametrize(
    "text",
    [
        "assets: [{class: a}]",
        "data: {colour: red}",
        "assets: [{enabled: maybe}]",
        "assets: [{enabled: true}]",
    ],
)
def test_rejects_invalid_configs(tmp_path, text):
    (tmp_path / "config.yaml").write_text(text)
    with pytest.raises(ValueError):
        load_config(str(tmp_path / "config.yaml"), TODAY)


@needs_yaml
def test_example_config_is_valid():
    config = load_config(
        str(Path(__file__).parent.parent / "config.example.yaml"), TODAY
    )
    assert (config.settings.timeframe.label, config.assets[0]["tickers"]) == (
        "1h",
        ["BRK.B", "ON"],
    )


def test_run_command_passes_options_to_job(spark, data_dir, out_dir):
    assert (
        cli.main(
            [
                "run",
                "time_bars",
                data_dir,
                "timespan=hour",
                "multiplier=4",
                "--save",
                out_dir,
            ]
        )
        == 0
    )
    assert set(values(spark.read.parquet(out_dir), "timeframe")) == {"4h"}
    with pytest.raises(SystemExit):
        cli.main(["run", "time_bars", data_dir, "multiplier=0"])


def test_list_command_prints_all_jobs(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.JOBS
    )
