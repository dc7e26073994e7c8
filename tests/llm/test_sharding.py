"""Shards are balanced, stratified by source, deterministic, and written in order."""

import re
import zlib
from collections import Counter
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketbars.llm import queries
from marketbars.llm.sharding import assign_shards, write_shards
from marketbars.session import configured
from tests.llm.support import collect_by_doc_id
from tests.support import make_df, values

SOURCES = ["hot"] * 700 + ["warm"] * 200 + [None] * 80 + ["rare"] * 23


@pytest.fixture
def docs(spark):
    return make_df(
        spark,
        "doc_id bigint, text string, source string",
        [(n, str(n), s) for n, s in enumerate(SOURCES)],
    )


def test_shards_and_their_slices_preserve_source_distribution(spark, docs):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = values(assign_shards(docs, 5), "shard", "slot", "source", "doc_id")
    assert sorted(row[3] for row in rows) == list(range(len(SOURCES)))
    for shard in range(5):
        shard_rows = [row for row in rows if row[0] == shard]
        assert len(shard_rows) in (200, 201) and [row[1] for row in shard_rows] == list(
            range(len(shard_rows))
        )
        for shard_slice in (shard_rows, shard_rows[:40], shard_rows[100:150]):
            counts = Counter(row[2] for row in shard_slice)
            for source, total in Counter(SOURCES).items():
                assert abs(counts[source] - total * len(shard_slice) / len(SOURCES)) < 2


def test_order_matches_global_sort_by_fractional_rank_with_one_shuffle(docs):
    hashed_rows = values(
        docs,
        "source",
        "xxhash64(0, doc_id)",
        "shiftrightunsigned(xxhash64(0, source), 32)",
        "doc_id",
    )
    fractional_ranks = [
        ((rank + offset / 2**32) / SOURCES.count(source), doc_id)
        for source, rows in groupby(hashed_rows, lambda row: row[0])
        for rank, (*_, offset, doc_id) in enumerate(rows)
    ]
    sharded = assign_shards(docs, 3)
    assert (
        len(
            re.findall(
                r"\bExchange", sharded._jdf.queryExecution().executedPlan().toString()
            )
        )
        == 1
    )
    assert [row[2] for row in values(sharded, "shard", "slot", "doc_id")] == [
        row[1] for row in sorted(fractional_ranks)
    ]


def test_order_depends_on_seed_but_not_partitioning(docs):
    baseline, repartitioned, reseeded = (
        collect_by_doc_id(assign_shards(df, 5, seed=seed), "shard", "slot")
        for df, seed in ((docs, 1), (docs.repartition(7), 1), (docs, 2))
    )
    assert (
        baseline == repartitioned
        and sum(a[0] == b[0] for a, b in zip(baseline, reseeded)) < 300
    )


def test_single_row_sources_are_distributed_across_shards(spark):
    docs = spark.range(800).selectExpr(
        "id AS doc_id", "'' AS text", "IF(id < 400, 'big', string(id)) AS source"
    )
    counts_by_shard = Counter(
        values(assign_shards(docs, 4).filter("source != 'big'"), "shard")
    )
    assert all(80 <= counts_by_shard[shard] <= 120 for shard in range(4))


def test_shards_are_written_in_slot_order(spark, docs, out_dir):
    written = write_shards(docs, 2, out_dir)
    assert values(written, *docs.columns) == values(docs)
    files = sorted(Path(out_dir).glob("shard=0/*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(502))


def test_job_reports_size_and_checksum(spark, small_dir):
    texts = [
        (text or "").encode()
        for text in collect_by_doc_id(
            spark.read.parquet(f"{small_dir}/documents.parquet"), "text"
        )
    ]
    manifest = collect_by_doc_id(
        queries.stratified_shards(spark, small_dir), "size", "text_crc32", "shard"
    )
    assert [row[:2] for row in manifest] == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    assert sorted(Counter(row[2] for row in manifest).values()) == [5] * 10 + [6] * 6
