"""Tests for versioned tables, packets and exports."""

import json
import math
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from marketbars.schemas import SERIES, SERIES_DDL
from marketbars.sinks.folders import Folder
from marketbars.sinks.json_exports import ProgressExport, export_bar_arrays
from marketbars.sinks.tables import KeyedTable, Table
from marketbars.sources.files import read_folder
from marketbars.sources.setup_files import decode_progress_files
from tests.support import DAY, assert_same_table, make_df, values

KEY_VALUE_DDL = "key bigint, value string"


def packet_files(folder, file_format, version=1):
    return sorted(Path(folder, file_format, f"version={version}").rglob("part-*"))


def test_write_overwrites_only_specified_partitions(spark, out_dir):
    table = Table(spark, out_dir, KEY_VALUE_DDL, partition_by=["key"])
    assert values(table.read()) == [] and not table.exists()
    table.write(make_df(spark, KEY_VALUE_DDL, [(1, "old"), (2, "old"), (3, "old")]))
    table.write(make_df(spark, KEY_VALUE_DDL, [(2, "new")]), replacing=[2, 3])
    assert values(table.read()) == [(1, "old"), (2, "new")]
    assert values(table.read(2)) == [(2, "new")]
    assert table.exists(3) and not table.exists(4)


def test_failed_write_leaves_table_unchanged(spark, out_dir):
    table = Table(spark, out_dir, KEY_VALUE_DDL)
    table.write(make_df(spark, KEY_VALUE_DDL, [(1, "kept")]))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(4).selectExpr(
                "id AS key", "IF(id = 3, raise_error('lost'), 'partial') AS value"
            )
        )
    assert values(table.read()) == [(1, "kept")]


def test_previous_version_stays_readable_after_overwrite(spark, out_dir):
    table = Table(spark, out_dir, KEY_VALUE_DDL, partition_by=["key"])
    table.write(make_df(spark, KEY_VALUE_DDL, [(1, "old")]))
    snapshot = table.read()
    table.write_whole(snapshot.withColumn("key", col("key") + 1))
    assert (values(snapshot), values(table.read())) == ([(1, "old")], [(2, "old")])
    assert table.superseded() == [f"file:{out_dir}/version=1"]


def test_upsert_compaction_preserves_all_keys(spark, out_dir):
    table = KeyedTable(spark, out_dir, KEY_VALUE_DDL, ["key"], fold_at=2)
    for n in range(1, 5):
        table.upsert(make_df(spark, KEY_VALUE_DDL, [(0, f"v{n}"), (n, "once")]))
    assert values(table.read()) == [(0, "v4"), *((n, "once") for n in range(1, 5))]
    assert [part.writes for part in table.parts()] == [4] and len(
        table.superseded()
    ) == 5


@pytest.fixture
def globbed(monkeypatch):
    """Record every name returned by `Folder.glob` on the driver."""
    names, original_glob = [], Folder.glob

    def glob_spy(folder, pattern):
        names.extend(matches := original_glob(folder, pattern))
        return matches

    monkeypatch.setattr(Folder, "glob", glob_spy)
    return names


def test_json_export_writes_one_array_per_day_partitioned_by_series(spark, out_dir):
    export_bar_arrays(
        make_df(
            spark,
            "stored_bars",
            [{"t": 2}, {"t": DAY}, {"t": 1}, {"t": 1, "ticker": "B"}],
        ),
        out_dir,
    )
    files = sorted(Path(out_dir).glob("*/*/*/*/ticker=A/part-*"))
    arrays = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert [[bar["t"] for bar in array] for array in arrays] == [[1, 2], [DAY]]


def test_json_export_overwrites_previous_and_reads_back_without_driver_file_index(
    spark, out_dir
):
    export_bar_arrays(make_df(spark, "stored_bars", [{"t": 5}]), out_dir)
    bars = make_df(
        spark, "stored_bars", [{"ticker": name, "t": 1} for name in ("", "X:B")]
    )
    exported = export_bar_arrays(bars, out_dir)
    assert (
        values(exported, "ticker", "t") == [("", 1), ("X:B", 1)]
        and exported.inputFiles() == []
    )
    table = Table(
        spark,
        out_dir,
        f"{SERIES_DDL}, value string",
        split_by=SERIES,
        file_format="text",
    )
    assert values(table.read(), "ticker") == ["", "X:B"]
    assert (
        export_bar_arrays(make_df(spark, "stored_bars", []), out_dir).isEmpty()
        and table.read().isEmpty()
    )


@pytest.mark.parametrize("keys", [0, 150_000])
def test_watermark_export_round_trips_with_one_json_object_per_file(
    spark, out_dir, keys
):
    columns = (
        "concat('m:c:X:', id) AS progress_key",
        "'1d' AS timeframe",
        "DATE '2024-01-01' + int(id % 99) last_day",
    )
    watermarks = spark.range(keys).selectExpr(*columns)
    export = ProgressExport(spark, out_dir)
    export.write(watermarks)
    assert_same_table(export.read().toArrow(), watermarks.toArrow())
    assert values(decode_progress_files(read_folder(spark, out_dir)), "state") == [
        "ok"
    ] * (2 if keys else 0)


def test_compaction_preserves_rows_and_empty_partitions_and_supersedes_old_versions(
    spark, out_dir
):
    table = Table(spark, out_dir, KEY_VALUE_DDL, partition_by=["key"])
    for key in (1, 2):
        table.write(make_df(spark, KEY_VALUE_DDL, [(key, "kept")]), replacing=[key, 7])
    table.compact()
    assert values(table.read()) == [
        (1, "kept"),
        (2, "kept"),
    ] and table.partitions() == [1, 2, 7]
    assert len(table.superseded()) == 2
