"""Tests for query plan properties that matter at scale: pushdown, no repeated parsing, and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from marketbars.functions.timeframes import FIVE_MINUTES
from marketbars.operators.aggregate import bars_from_trades
from marketbars.operators.blocks import detect_skewed_blocks
from marketbars.operators.joins import join_on_coarse_keys
from marketbars.queries import analytics, bars, runs
from marketbars.session import checkpoint, configured, get_shared_folder
from marketbars.streaming.seen_ids import SeenIds
from tests.support import get_physical_plan, values

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (scan,) = re.findall(
            "FileScan.*", get_physical_plan(analytics.top_movers(spark, data_dir))
        )
    assert (
        "EqualTo(timeframe,1d)" in scan and "vw" not in scan.partition("ReadSchema")[2]
    )


def test_bars_are_partially_deduplicated_before_shuffle(spark, data_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(bars.adjust_bars(spark, data_dir)),
    )


def test_time_bars_use_single_shuffle(spark, data_dir):
    assert get_physical_plan(bars.time_bars(spark, data_dir)).count("Exchange") == 1


@pytest.mark.parametrize("max_block_rows", [100, 10_000])
def test_bars_match_with_and_without_skew_handling(spark, max_block_rows):
    ticks = spark.range(3000).selectExpr(
        "id % 1000 AS seq",
        "'feed' AS source",
        "'stocks' AS asset_class",
        "if(id % 1000 < 990, 'BUSY', 'CALM') AS ticker",
        "timestamp_millis(id % 1000) AS ts",
        "double(id % 1000 + 1) AS price",
        "2L AS size",
    )
    result = bars_from_trades(
        checkpoint(ticks), FIVE_MINUTES, max_block_rows=max_block_rows
    )
    assert values(result, "ticker", "o", "c", "v", "n") == [
        ("BUSY", 1, 990, 1980, 990),
        ("CALM", 991, 1000, 20, 10),
    ]
    assert bool(
        re.search(r"hashpartitioning\([^)]*seq", get_physical_plan(result))
    ) == (max_block_rows == 100)


def test_shuffle_partitions_scale_with_tick_count(spark):
    ticks = spark.range(20_000_000).selectExpr(
        "id AS seq",
        *(f"string(id % 2) AS {name}" for name in ("source", "asset_class", "ticker")),
        "timestamp_seconds(id) AS ts",
        "1D AS price",
        "1L AS size",
    )
    (num_partitions,) = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)",
        get_physical_plan(bars_from_trades(ticks, FIVE_MINUTES)),
    )
    assert 20_000_000 / int(num_partitions) < 500_000


def test_hot_key_is_repartitioned_after_coarse_join(spark):
    skewed_df = spark.range(4000).selectExpr("id % 1 AS key", "id")
    lookup_df = spark.range(1).selectExpr("id AS key", "5 AS fact")
    with configured(
        spark,
        NO_BROADCASTS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        grouped = (
            join_on_coarse_keys(skewed_df, lookup_df, ["key"])
            .groupBy("key", "id")
            .agg(F.max("fact"))
        )
        assert len(set(values(grouped, "spark_partition_id()"))) == 8


def test_checkpoints_are_reliable(spark):
    checkpoint_path = (
        checkpoint(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    assert checkpoint_path.startswith(get_shared_folder(spark))


def test_stream_is_partially_deduplicated_in_jvm_before_shuffle(spark, out_dir):
    seen_ids = SeenIds(spark, out_dir, "id")
    df = spark.range(3000).selectExpr("id % 3 AS id")
    seen_ids.add(df.limit(1))
    with configured(spark, NO_BROADCASTS):
        plan = get_physical_plan(seen_ids.unseen(df))
    assert (
        "HashAggregate" in plan.partition("Range (")[0].rpartition("Exchange")[2]
        and "Arrow" not in plan
    )


def test_skew_detection_uses_block_size_not_table_size(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id div 20 AS block")
    assert (
        detect_skewed_blocks(df, ["key"], max_rows=10) is None
        and detect_skewed_blocks(df.limit(0), ["key"]) is None
    )
    assert values(
        df.filter(
            detect_skewed_blocks(df.union(df.limit(1)), ["key"], max_rows=10)
        ).distinct()
    ) == [(0, 0)]


def test_skewed_bucket_is_detected_without_shuffle_and_repartitioned(spark):
    ticks = spark.range(3_000_000).selectExpr(
        "id AS seq",
        "'feed' AS source",
        "'stocks' AS asset_class",
        "if(id % 10 < 9, 'BUSY', string(id % 5000)) AS ticker",
        "timestamp_millis(id % 300000) AS ts",
        "1D AS price",
        "1L AS size",
    )
    sc = spark.sparkContext
    sc.setJobGroup("planning bars", "")
    result = bars_from_trades(ticks, FIVE_MINUTES, max_block_rows=2_000_000)
    sc.setLocalProperty("spark.jobGroup.id", None)
    (job,) = map(
        sc.statusTracker().getJobInfo,
        sc.statusTracker().getJobIdsForGroup("planning bars"),
    )
    assert len(job.stageIds) == 1 and re.search(
        r"hashpartitioning\([^)]*seq", get_physical_plan(result)
    )
