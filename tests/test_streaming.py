"""Tests for streaming jobs across restarts, with duplicates, late data and restatements in later batches."""

import json
import os
from datetime import date, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketbars.session import configured
from marketbars.sinks.folders import Folder
from marketbars.sinks.tables import load_folders
from marketbars.streaming.base import read_landing_stream
from marketbars.streaming.ingest import IncrementalIngest
from marketbars.streaming.monitoring import LaneErrors, LiveWatermarks, RunProgress
from marketbars.streaming.rollup import LiveRollup
from marketbars.streaming.seen_ids import SeenIds
from marketbars.streaming.trades import PriceBoard, SettledBars, TradingSessions
from tests.support import (
    HOUR,
    MINUTE,
    make_arrow_table,
    make_df,
    parse_utc,
    get_physical_plan,
    values,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a landing file and runs a new job instance from its checkpoints."""
    landing_dir = tmp_path / "landed"
    file_counter = count()
    landing_dir.mkdir()

    def write_and_run_job(job_class, table, rows, **options):
        if rows:
            pq.write_table(
                make_arrow_table(table, rows),
                landing_dir / f"{next(file_counter)}.parquet",
            )
        job = job_class(
            read_landing_stream(spark, str(landing_dir), table),
            str(tmp_path / "job"),
            **options,
        )
        job.catch_up({"spark.sql.shuffle.partitions": "1"})
        return job

    return write_and_run_job


def timestamp_at(minutes):
    return parse_utc("1970-01-01") + timedelta(minutes=minutes)


def make_tick(seq, minutes, price=10.0, delay=0):
    return {
        "seq": seq,
        "ts": timestamp_at(minutes),
        "price": price,
        "reported_at": timestamp_at(minutes + delay),
    }


def test_settled_bars_append_once_from_persisted_state_and_quarantine_late_ticks(
    deliver, tmp_path
):
    first_batch = [
        make_tick(1, 61),
        make_tick(2, 66),
        make_tick(3, 76),
        make_tick(4, 76, price=None),
    ]
    assert values(
        deliver(SettledBars, "ticks", first_batch).read(), "t div 60000", "n"
    ) == [(60, 1)]
    job = deliver(
        SettledBars,
        "ticks",
        [
            make_tick(3, 76),
            make_tick(5, 66, delay=10),
            make_tick(6, 62, delay=15),
            make_tick(7, 90),
        ],
    )
    assert values(job.read(), "t div 60000", "n") == [(60, 1), (65, 2), (75, 1)]
    assert values(job.quarantined(), "seq", "reason") == [(4, "unusable"), (6, "late")]
    assert list(tmp_path.rglob("*.changelog"))


def test_tick_arriving_after_bar_closes_is_quarantined(deliver, caplog):
    deliver(SettledBars, "ticks", [make_tick(1, 61), make_tick(2, 80)])
    job = deliver(
        SettledBars,
        "ticks",
        [make_tick(3, 62), make_tick(4, 69.9), make_tick(5, 70), make_tick(6, 200)],
    )
    assert values(job.read(), "t div 60000", "n") == [(60, 1), (70, 1), (80, 1)]
    assert (
        values(job.quarantined(), "seq", "reason") == [(3, "missed"), (4, "missed")]
        and "2 ticks" in caplog.text
    )
    assert job.account() == {
        "landed": 6,
        "in_bars": 3,
        "unusable": 0,
        "late": 0,
        "missed": 2,
    }


def test_missed_ticks_match_watermark_drops_for_out_of_order_files(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    for file_index, minutes in enumerate(
        [(100,), (20, 150), (30, 95, 120), (91, 139, 141, 160), (146,), (144,), (999,)]
    ):
        file = tmp_path / "landed" / f"{file_index}.parquet"
        pq.write_table(
            make_arrow_table(
                "ticks", [make_tick(minute, minute) for minute in minutes]
            ),
            file,
        )
        os.utime(file, (file.stat().st_mtime + file_index,) * 2)
    job = SettledBars(
        read_landing_stream(
            spark, f"{tmp_path}/landed", "ticks", maxFilesPerTrigger="1"
        ),
        f"{tmp_path}/job",
    )
    (query,) = job.start({"spark.sql.shuffle.partitions": "1"}, availableNow=True)
    query.awaitTermination()
    dropped_count = sum(
        state.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for state in progress.stateOperators
    )
    assert values(job.quarantined(), "seq") == [30, 91, 139, 144] and dropped_count == 4
    assert values(job.read(), "t div 60000", "n") == [
        (start, 1) for start in (20, 95, 100, 120, 140, 145, 150, 160)
    ]


def test_trades_in_same_bar_share_state_rows_and_are_deduplicated(
    spark, deliver, tmp_path
):
    trades = [make_tick(seq, 61, price=float(seq)) for seq in (*range(1, 501), 2**40)]
    pq.write_table(
        make_arrow_table("ticks", trades), tmp_path / "landed" / "first.parquet"
    )
    job = SettledBars(
        read_landing_stream(spark, f"{tmp_path}/landed", "ticks"), f"{tmp_path}/job"
    )
    (query,) = job.start({"spark.sql.shuffle.partitions": "1"}, availableNow=True)
    query.awaitTermination()
    assert (
        sum(
            state.numRowsUpdated
            for progress in query.recentProgress
            for state in progress.stateOperators
        )
        == 2
    )
    job = deliver(
        SettledBars,
        "ticks",
        [*trades, make_tick(1, 61, price=1.5), make_tick(2**41, 90)],
    )
    assert values(job.read(), "t div 60000", "o", "l", "c", "v", "n") == [
        (60, 1.5, 1.5, 2.0**40, 501, 501)
    ]


def test_future_dated_tick_is_retained_without_closing_open_bars(deliver):
    first_batch = [make_tick(1, 61), make_tick(2, 500, delay=-438)]
    assert deliver(SettledBars, "ticks", first_batch).read().isEmpty()
    deliver(SettledBars, "ticks", [*first_batch, make_tick(3, 63), make_tick(4, 64)])
    job = deliver(SettledBars, "ticks", [make_tick(5, 501), make_tick(6, 515)])
    assert (
        values(job.read(), "t div 60000", "n") == [(60, 3), (500, 2)]
        and job.quarantined().isEmpty()
    )


def test_older_trade_does_not_overwrite_newer_trade(deliver):
    deliver(PriceBoard, "ticks", [make_tick(1, 1500, price=5.0)])
    job = deliver(
        PriceBoard,
        "ticks",
        [
            make_tick(1, 1500, price=5.0),
            make_tick(2, 1450, price=9.0),
            make_tick(3, 10, price=1.0),
        ],
    )
    assert values(
        job.table.read(), "seq", "last_price", "day_high", "day_low", "day_volume"
    ) == [(1, 5.0, 9.0, 5.0, 2)]


def test_batch_replay_after_crash_is_idempotent(deliver, tmp_path):
    class FailingTradingSessions(TradingSessions):
        def apply(self, new_rows_df, batch_id):
            super().apply(new_rows_df, batch_id)
            raise OSError("lost")

    with pytest.raises(StreamingQueryException):
        deliver(FailingTradingSessions, "ticks", [make_tick(1, 10)])
    assert values(
        deliver(TradingSessions, "ticks", [make_tick(1, 10), make_tick(2, 11)]).read(),
        "trades",
    ) == [2]


def test_consecutive_ids_are_stored_compactly_and_late_id_counts_once(
    spark, deliver, tmp_path
):
    columns = (
        "id AS result_id",
        "1L AS run_id",
        "true AS ok",
        "1L AS bars",
        "timestamp_millis(0) AS finished_at",
    )
    spark.range(1_000_000).filter("id != 777").selectExpr(*columns).write.parquet(
        f"{tmp_path}/landed/history"
    )
    deliver(RunProgress, "job_results", [])
    late_results = [
        {"result_id": result_id, "finished_at": timestamp_at(0), "ok": True, "bars": 1}
        for result_id in (776, 777, 777, 999_999)
    ]
    for _ in range(2):
        job = deliver(RunProgress, "job_results", late_results)
        assert values(job.read(), "done") == [1_000_000]
    assert job.seen.table.load(job.seen.table.parts()).count() == 31 and not list(
        tmp_path.rglob("state")
    )


def test_seen_ids_distinguishes_negative_and_sparse_ids_from_adjacent_ids(
    spark, out_dir
):
    boundary_ids = [-(2**63) + 1, -32_768, -64, -1, 63, 127, 32_768, 2**40, 2**63 - 2]
    seen_ids = SeenIds(spark, out_dir, "id")
    for id_batch in (boundary_ids[:5], [], boundary_ids[3:]):
        seen_ids.add(make_df(spark, "id bigint", zip(id_batch)))
    candidate_ids = sorted(
        {boundary_id + offset for boundary_id in boundary_ids for offset in (-1, 0, 1)}
    )
    assert values(
        seen_ids.unseen(make_df(spark, "id bigint", zip(candidate_ids * 2))), "id"
    ) == sorted(set(candidate_ids) - set(boundary_ids))
    assert values(seen_ids.table.read(), "sum(size(words))") == [8]


def test_very_late_id_does_not_load_intermediate_bitmaps(spark, out_dir):
    seen_ids = SeenIds(spark, out_dir, "id")
    seen_ids.add(spark.range(0, 32_768_000, 1024))
    batch_df = make_df(
        spark, "id bigint", zip([1024, 1025, 5 * 32_768, 32_766_976, 32_766_977])
    )
    assert values(seen_ids.near(batch_df), "id_range") == [0, 5, 999]
    assert (
        values(seen_ids.unseen(batch_df), "id") == [1025, 32_766_977]
        and seen_ids.unseen(batch_df.limit(0)).isEmpty()
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(seen_ids.near(batch_df))
    assert (
        "LessThanOrEqual(id_range,5)" in plan
        and "GreaterThanOrEqual(id_range,999)" in plan
    )


def test_live_watermarks_use_latest_day_from_successful_results(deliver):
    def make_result(ticker, ok, to_day, settled_day=None):
        date_fields = {
            "to_day": date(2024, 1, to_day),
            "settled_day": settled_day and date(2024, 1, settled_day),
        }
        return {"ticker": ticker, "ok": ok} | date_fields

    deliver(
        LiveWatermarks,
        "job_results",
        [
            make_result("A", True, 9, 5),
            make_result("B", True, 3),
            make_result("C", False, 9),
        ],
    )
    job = deliver(
        LiveWatermarks,
        "job_results",
        [
            make_result("A", True, 4),
            make_result("A", False, 8),
            make_result("B", True, 7),
        ],
    )
    assert values(job.read(), "ticker", "day(last_day)") == [("A", 5), ("B", 7)]


def test_late_tick_merges_two_sessions(deliver):
    assert values(
        deliver(TradingSessions, "ticks", [make_tick(1, 10), make_tick(2, 70)]).read(),
        "trades",
    ) == [1, 1]
    job = deliver(TradingSessions, "ticks", [make_tick(2, 70), make_tick(3, 40)])
    assert values(job.read(), "first_ms", "last_ms", "trades") == [
        (10 * MINUTE, 70 * MINUTE, 3)
    ]


def test_late_result_counts_in_event_time_window_and_duplicate_is_ignored(deliver):
    earlier_result, later_result = (
        {
            "result_id": minute,
            "finished_at": timestamp_at(minute),
            "ok": minute > 15,
            "bars": 5,
        }
        for minute in (1, 40)
    )
    deliver(RunProgress, "job_results", [later_result])
    job = deliver(RunProgress, "job_results", [earlier_result, later_result])
    assert values(job.read()) == [
        (1, 15 * MINUTE, 1, 0, 1, 0),
        (1, 45 * MINUTE, 2, 1, 1, 5),
    ]


def test_very_late_call_counts_in_all_three_sliding_windows(deliver):
    def make_responses(*minutes):
        return [
            {"response_id": minute, "received_at": timestamp_at(minute)}
            for minute in minutes
        ]

    deliver(LaneErrors, "bar_responses", make_responses(100, 100_000))
    assert values(
        deliver(LaneErrors, "bar_responses", make_responses(101, 100_000)).read(),
        "calls",
    ) == [1, 1, 1, 2, 2, 2]


def test_restatement_lowers_or_removes_hourly_bar(spark, deliver):
    def make_bar(t, run_id, high):
        return {"timeframe": "5min", "t": t, "run_id": run_id, "h": high}

    deliver(
        LiveRollup,
        "stored_bars",
        [
            make_bar(HOUR, 2, 50.0),
            make_bar(HOUR + 5 * MINUTE, 2, 20.0),
            make_bar(2 * HOUR, 2, 30.0),
        ],
    )
    restated_bars = [
        make_bar(HOUR, 3, 11.0),
        make_bar(HOUR + 5 * MINUTE, 1, 99.0),
        make_bar(2 * HOUR, 3, 0.0),
    ]
    job = deliver(LiveRollup, "stored_bars", restated_bars)
    assert values(job.read(), "t", "h", "v") == [(HOUR, 20.0, 2)]
    job.compact()
    job.apply(make_df(spark, "stored_bars", restated_bars), 1)
    assert values(job.read(), "t", "h", "v") == [(HOUR, 20.0, 2)]


def test_job_success_requires_all_chunks_and_is_reverted_by_later_error(spark, deliver):
    def make_response(response_id, chunk_no, status="OK"):
        body = json.dumps({"status": status, "results": [{"t": 1, "v": 10}]})
        return {
            "response_id": response_id,
            "chunk_no": chunk_no,
            "chunk_count": 2,
            "body": body,
        }

    def get_summary(job):
        return values(
            job.read(), "successes", "failures", "bars", "volume", "day(last_day)"
        )

    assert get_summary(
        deliver(IncrementalIngest, "bar_responses", [make_response(5, 1)])
    ) == [(0, 1, 0, 0, None)]
    second_batch = [
        make_response(5, 1),
        make_response(3, 0),
        make_response(4, 1, "ERROR"),
    ]
    job = deliver(IncrementalIngest, "bar_responses", second_batch)
    job.apply(make_df(spark, "bar_responses", second_batch), 1)
    job.compact()
    assert get_summary(deliver(IncrementalIngest, "bar_responses", [])) == [
        (1, 0, 2, 20, 30)
    ]
    job = deliver(IncrementalIngest, "bar_responses", [make_response(6, 0, "ERROR")])
    assert get_summary(job) == [(0, 1, 0, 0, None)]
    assert values(job.quarantine.read(), "response_id") == [4, 6]
    assert values(job.reports.read(1), "report", "reason") == [
        ("failed", "API status not OK: ERROR")
    ]


def make_complete_job_response(response_id, run_id=1):
    body = json.dumps({"status": "OK", "results": [{"t": 1, "v": 10}]})
    return {
        "response_id": response_id,
        "run_id": run_id,
        "ticker": f"T{response_id}",
        "body": body,
    }


def test_ingest_compacts_folders_incrementally_and_reports_per_run(
    spark, tmp_path, monkeypatch
):
    loaded_paths, original_glob = [], Folder.glob

    def spy_load_folders(spark, root, names, *args):
        loaded_paths.extend(f"{root.path.rpartition('/')[2]}/{name}" for name in names)
        return load_folders(spark, root, names, *args)

    def glob_without_version_scan(folder, pattern):
        assert "version=*" not in pattern
        return original_glob(folder, pattern)

    monkeypatch.setattr("marketbars.sinks.tables.load_folders", spy_load_folders)
    monkeypatch.setattr(Folder, "glob", glob_without_version_scan)
    job = IncrementalIngest(
        read_landing_stream(spark, str(tmp_path), "bar_responses"), f"{tmp_path}/job"
    )
    reply_folder_counts = []
    for batch_id, run_id in enumerate([1, 2, 2, 2, 2, 3]):
        loaded_paths.clear()
        job.apply(
            make_df(
                spark, "bar_responses", [make_complete_job_response(batch_id, run_id)]
            ),
            batch_id,
        )
        reply_folder_counts.append(
            len({path for path in loaded_paths if path.startswith("replies/")})
        )
    assert (
        reply_folder_counts == [1, 1, 2, 3, 2, 1]
        and values(job.read(), "bars") == [1] * 6
    )
    assert values(job.reports.read(2), "ticker") == [
        "T1",
        "T2",
        "T3",
        "T4",
    ] and job.reports.partitions() == [1, 2, 3]
    assert values(
        job.totals.read(2).filter("level = 'total'"), "successes", "bars"
    ) == [(4, 4)]


def test_reverted_success_rolls_back_watermark_even_after_crash(
    spark, tmp_path, monkeypatch
):
    job = IncrementalIngest(
        read_landing_stream(spark, str(tmp_path), "bar_responses"), f"{tmp_path}/job"
    )
    job.apply(make_df(spark, "bar_responses", [make_complete_job_response(0)]), 0)
    error_response_df = make_df(
        spark,
        "bar_responses",
        [make_complete_job_response(0) | {"response_id": 1, "http_status": 500}],
    )
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(job.watermarks, "upsert", lambda _: 1 / 0)
        job.apply(error_response_df, 1)
    job.compact()
    job.apply(error_response_df, 1)
    assert values(job.read(), "failures", "bars", "last_day") == [(1, 0, None)]
