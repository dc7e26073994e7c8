"""Tests for concurrent writes and for compaction, which keeps reads cheap after many appends."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql.functions import col

from marketbars.operators.watermarks import advance
from marketbars.plans.lake import Lake
from marketbars.plans.runs import DAILY, RunLog
from marketbars.session import run_concurrently
from marketbars.sinks import commits
from marketbars.sinks.commits import CommitLog, ConcurrentWriteError, PartitionVersion
from marketbars.sinks.folders import Folder, scratch, scratch_path
from marketbars.sinks.tables import KeyedTable, Table, TieredTable
from tests.support import make_df, values

KEY_VALUE_DDL = "key bigint, value string"


def run_simultaneously(count, action):
    barrier = Barrier(count)
    with ThreadPoolExecutor(count) as pool:
        return list(
            pool.map(
                lambda worker_id: (barrier.wait(), action(worker_id))[1], range(count)
            )
        )


def test_concurrent_writers_claim_distinct_versions(spark, out_dir):
    versions = run_simultaneously(
        16, lambda _: CommitLog(Folder(spark, out_dir)).claim_version()
    )
    assert sorted(versions) == list(range(1, 17))


def test_create_once_does_not_overwrite_on_hadoop_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./data", tmp_path.as_uri()
    )
    folder = Folder(spark, "viewfs://mounted/data/table")
    assert [folder.create_once("log/first", text) for text in ("won é", "lost")] == [
        True,
        False,
    ]
    assert folder.read_text("log/first") == "won é" and folder.glob("log/*") == [
        "log/first"
    ]


def test_concurrent_partition_overwrites_keep_one_write_and_preserve_other_partitions(
    spark, out_dir
):
    def write(writer_id):
        df = make_df(
            spark, KEY_VALUE_DDL, [(9, f"from {writer_id}"), (writer_id, "own")]
        )
        Table(spark, out_dir, KEY_VALUE_DDL, partition_by=["key"]).write(df)

    run_simultaneously(4, write)
    assert values(
        Table(spark, out_dir, KEY_VALUE_DDL, partition_by=["key"]).read(), "key"
    ) == [0, 1, 2, 3, 9]


def test_conditional_write_skips_existing_partition(spark, out_dir):
    table = Table(spark, out_dir, KEY_VALUE_DDL, partition_by=["key"])
    for value in ("first", "second"):
        table.write(make_df(spark, KEY_VALUE_DDL, [(1, value)]), unless=1)
    assert values(table.read()) == [(1, "first")]


def test_update_retries_on_write_conflict(spark, out_dir):
    def increment():
        table = Table(spark, out_dir, "id bigint")
        table.update(lambda: table.read().withColumn("id", col("id") + 1))

    Table(spark, out_dir, "id bigint").write(spark.range(1))
    run_concurrently(spark, *[increment] * 4)
    assert values(Table(spark, out_dir, "id bigint").read(), "id") == [4]


def test_update_fails_without_committing_after_max_attempts(
    spark, out_dir, monkeypatch
):
    def build_conflicting_update():
        Table(spark, out_dir, KEY_VALUE_DDL).write(
            make_df(spark, KEY_VALUE_DDL, [(1, "rival")])
        )
        return make_df(spark, KEY_VALUE_DDL, [(1, "own")])

    monkeypatch.setattr(commits, "MAX_ATTEMPTS", 2)
    with pytest.raises(ConcurrentWriteError):
        Table(spark, out_dir, KEY_VALUE_DDL).update(build_conflicting_update)
    assert values(Table(spark, out_dir, KEY_VALUE_DDL).read()) == [(1, "rival")]


def test_last_committed_upsert_wins_even_if_started_first(spark, out_dir):
    table = KeyedTable(spark, out_dir, KEY_VALUE_DDL, ["key"])
    slow_df, fast_df = (
        make_df(spark, KEY_VALUE_DDL, [(1, value)]) for value in ("slow", "fast")
    )
    table.append(slow_df, notes=lambda: table.upsert(fast_df) or {})
    assert values(table.read()) == [(1, "slow")]


def test_table_remains_usable_after_log_truncation(spark, tmp_path):
    for key in range(3):
        Table(spark, f"{tmp_path}/whole", KEY_VALUE_DDL, partition_by=["key"]).write(
            make_df(spark, KEY_VALUE_DDL, [(key, "old")])
        )
    shutil.copytree(
        tmp_path / "whole",
        tmp_path / "trimmed",
        ignore=shutil.ignore_patterns("c*-[12]"),
    )
    table = Table(spark, f"{tmp_path}/trimmed", KEY_VALUE_DDL, partition_by=["key"])
    table.write(make_df(spark, KEY_VALUE_DDL, [(3, "new")]))
    assert values(table.read(), "key") == [0, 1, 2, 3] and table.parts(3) == [
        PartitionVersion(4, "key=3")
    ]


def test_read_fails_when_data_has_no_commit_log(spark, out_dir):
    make_df(spark, KEY_VALUE_DDL, [(1, "copied")]).write.parquet(f"{out_dir}/version=1")
    with pytest.raises(FileNotFoundError, match="_log"):
        Table(spark, out_dir, KEY_VALUE_DDL).read()


def test_concurrent_runs_get_one_id_per_distinct_request(spark, out_dir):
    runs = run_simultaneously(
        12,
        lambda worker_id: RunLog(spark, out_dir).begin(
            date(2024, 1, 31), DAILY, str(worker_id % 6)
        ),
    )
    assert len(set(runs)) == len({run.run_id for run in runs}) == 6
    log = RunLog(spark, out_dir)
    log.close(runs[0])
    assert log.unclosed() == sorted(set(runs) - {runs[0]})


def test_concurrent_runs_preserve_all_watermark_updates(spark, out_dir):
    def advance_watermark(worker_id):
        results = make_df(
            spark, "job_results", [{"ticker": str(worker_id), "ok": True}]
        )
        Lake(spark, out_dir).change_watermarks(
            lambda watermarks: advance(watermarks, results)
        )

    run_simultaneously(3, advance_watermark)
    assert Lake(spark, out_dir).watermarks.read().count() == 3


def test_tiered_table_directory_count_grows_logarithmically_with_batches(
    spark, out_dir, monkeypatch
):
    table = TieredTable(spark, out_dir, KEY_VALUE_DDL)
    part_counts = []
    rewrite_counts = []
    # Only the commit metadata matters here, so no rows are written.
    monkeypatch.setattr(
        table,
        "_add_version",
        lambda df: [PartitionVersion(table.log.claim_version(), "")],
    )
    monkeypatch.setattr(
        table,
        "_merged",
        lambda parts: rewrite_counts.extend(part.writes for part in parts),
    )
    for batch_id in range(201):
        table.append(None, batch_id)
        part_counts.append(len(table.parts()))
        table.fold()
    assert part_counts[200] <= 2 * part_counts[20] and max(part_counts) <= 2 * max(
        part_counts[:21]
    )
    assert (
        sum(part.writes for part in table.parts()) == 201
        and sum(rewrite_counts) < 4 * 201
    )


def test_scratch_removes_only_tables_created_in_its_scope(spark):
    def write_scratch_table():
        path = scratch_path(spark)
        spark.range(1).write.parquet(path)
        return Path(path.removeprefix("file:"))

    outer_path = write_scratch_table()
    with scratch(spark):
        inner_path = write_scratch_table()
        assert inner_path.exists()
    assert outer_path.exists() and not inner_path.parent.exists()
