"""Compare vector search, mining and clustering with brute-force references using Python integers. All data is synthetic."""

import math
from hashlib import sha256
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit

from marketbars.llm import pivot_search, queries, queries_sql
from marketbars.llm.clustering import Codebook, cluster_vectors
from marketbars.llm.defaults import TABLES
from marketbars.llm.hard_negatives import SortedLists, mine_hard_negatives
from marketbars.llm.pivot_search import Annuli, PivotIndex, build_pivot_index
from marketbars.llm.vectors import Space, quantize, visit_blocks
from marketbars.session import configured
from tests.llm.support import assert_matches_sql
from tests.support import make_df, values

CONFLICTING_COLUMNS = (
    "vector",
    "block",
    "row",
    "rank",
    "score",
    "visitor",
    "anchor",
    "cluster",
    "distance",
    "pivot",
    "x",
)
EDGE_CASE_ROWS = [
    (None, [1.0, 1.0, 1.0], 0),
    (1000, None, 0),
    (1002, [1.0, None, 1.0], 0),
    (1004, [math.nan, 1.0, 1.0], 1),
    (1006, [1.0, 1.0, -math.inf], 1),
    (1008, [2.0, 2.0, 2.0], None),
    (1010, [], 1),
    (1012, [0.0, 0.0, 0.0], 0),
    (1014, [1.5], 2),
    (1016, [0.5] * 9, 2),
    (1018, [-9.0, -9.0, -9.0], 7),
    (-(2**63), [0.0, 0.0, 0.0], 2),
    (2**63 - 2, [1.0, 0.0, -1.0], 2),
    *[(1020, [1.0, 1.5, 0.5], 1)] * 3,
]


def random_rows(count, dims, spread=1.0, seed=0):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, spread, (count, dims)).astype(np.float32).tolist()
    return list(zip(range(count), vectors, rng.choice([0, 0, 0, 1, 2], count).tolist()))


# Each case is (rows, scale). A small scale produces many ties; the large ones need doubles and 64-bit integers.
CASES = {
    "odd rows and ties": (random_rows(120, 3) + EDGE_CASE_ROWS, 2),
    "a flood of copies": (
        random_rows(60, 6) + [(n, [2.0] * 6, n % 3) for n in range(60, 200)],
        100,
    ),
    "beyond single precision": (random_rows(90, 5, spread=300), 256),
    "beyond double precision": (random_rows(90, 5, spread=5e5), 256),
    "two rows": (random_rows(2, 4), 64),
    "no usable row": (EDGE_CASE_ROWS[:5], 64),
    "no row": ([], 64),
}


def make_embeddings(spark, rows):
    return (
        make_df(spark, TABLES["embeddings"], rows)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other")))
    )


def quantize_valid_rows(rows, scale):
    return [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def rank_by_similarity(vector, rows):
    """Return (id, score) pairs sorted by descending dot product, breaking ties by id."""
    scored = (
        (vec_id, sum(a * b for a, b in zip(vector, other))) for vec_id, other, _ in rows
    )
    return sorted(scored, key=lambda hit: (-hit[1], hit[0]))


def brute_force_search(query_rows, rows, k):
    return sorted(
        (query_id, rank, *hit)
        for query_id, vector, _ in query_rows
        for rank, hit in enumerate(
            rank_by_similarity(vector, [row for row in rows if row[0] != query_id])[:k],
            1,
        )
    )


def brute_force_triples(rows, num_positives, num_negatives):
    rows, triples = [row for row in rows if row[2] is not None], []
    for anchor, vector, label in (row for row in rows if row[0] % 2 == 0):
        negatives = rank_by_similarity(vector, [row for row in rows if row[2] != label])
        for pos_id, pos_score in rank_by_similarity(
            vector, [row for row in rows if row[2] == label and row[0] != anchor]
        )[:num_positives]:
            hard_negatives = [
                hit
                for hit in negatives
                if 80 * pos_score <= 100 * hit[1] <= 100 * pos_score
            ][:num_negatives]
            triples += [
                (anchor, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_id, neg_score) in enumerate(hard_negatives, 1)
            ]
    return sorted(triples)


def brute_force_clusters(rows, k, rounds, seed):
    def find_nearest_centroid(vector):
        distances = [
            sum((a - b) ** 2 for a, b in zip_longest(vector, centroid, fillvalue=0))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    sorted_by_hash = sorted(
        rows, key=lambda row: sha256(f"{seed}:{row[0]}".encode()).hexdigest()
    )
    centroids = [vector for _, vector, _ in sorted_by_hash[:k]]
    for _ in range(rounds):
        assignments = [
            (find_nearest_centroid(vector)[0], vector) for _, vector, _ in rows
        ]
        for cluster_id in range(len(centroids)):
            if members := [
                vector for cluster, vector in assignments if cluster == cluster_id
            ]:
                centroids[cluster_id] = [
                    sum(column) // len(members)
                    for column in zip_longest(*members, fillvalue=0)
                ]
    return (
        sorted((vec_id, *find_nearest_centroid(vector)) for vec_id, vector, _ in rows),
        centroids,
    )


@pytest.mark.parametrize("case", CASES)
def test_search_matches_brute_force(spark, case):
    rows, scale = CASES[case]
    embeddings = make_embeddings(spark, rows)
    valid_rows = quantize_valid_rows(rows, scale)
    result = build_pivot_index(embeddings, scale).search(
        embeddings.filter("vec_id % 2 = 0"), 7
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert values(result) == brute_force_search(
        [row for row in valid_rows if row[0] % 2 == 0], valid_rows, 7
    )


@pytest.fixture
def visits(monkeypatch):
    """Record the number of block probes in each search step."""
    counts = []

    def spy_visit_blocks(entries, probes, *args, **kwargs):
        counts.append(probes.count())
        return visit_blocks(entries, probes, *args, **kwargs)

    monkeypatch.setattr(pivot_search, "visit_blocks", spy_visit_blocks)
    return counts


def test_search_prunes_most_blocks_for_clustered_vectors(spark, visits):
    rng = np.random.default_rng(1)
    vectors = (
        np.eye(8)[rng.integers(8, size=8000)] + rng.normal(0, 0.03, (8000, 8))
    ).astype(np.float32)
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    index = build_pivot_index(make_embeddings(spark, rows), 1000, max_block_rows=200)
    result = index.search(make_embeddings(spark, rows[:30]), 5)
    assert values(result) == brute_force_search(
        quantize_valid_rows(rows[:30], 1000), quantize_valid_rows(rows, 1000), 5
    )
    assert index.entries.count() == 8000 and sum(visits) < 30 * index.blocks / 3


def test_search_prunes_duplicates_that_can_only_tie(spark, visits):
    embeddings = make_embeddings(
        spark, [(vec_id, [1.0, 2.0], 0) for vec_id in range(2000)]
    )
    result = build_pivot_index(embeddings, 64, max_block_rows=100).search(
        embeddings, 3, max_visitors=500
    )
    assert (
        values(result.filter("query_id = 1"), "vec_id") == [0, 2, 3]
        and result.count() == 6000
    )
    assert visits == [2000]


def test_saved_index_serves_new_queries_with_zones_and_multi_batch_blocks(
    spark, visits, out_dir
):
    rows = random_rows(410, 12)
    query_rows = [
        (500 + n, vector, None) for n, vector, _ in random_rows(9, 14, 900, seed=5)
    ]
    build_pivot_index(make_embeddings(spark, rows), 16, max_block_rows=10).save(out_dir)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = PivotIndex.load(spark, out_dir).search(
            make_embeddings(spark, query_rows), 25, max_zones=21
        )
    assert (
        values(result)
        == brute_force_search(
            quantize_valid_rows(query_rows, 16), quantize_valid_rows(rows, 16), 25
        )
        and len(visits) == 3
    )


@settings(deadline=None)
@given(
    st.sampled_from([3, 2**28]).flatmap(
        lambda n: arrays(np.int64, (7, 3), elements=st.integers(-n, n))
    )
)
def test_annulus_score_cap_is_upper_bound(vectors):
    pivot = vectors[:1]
    query_vectors = vectors[1:5]
    members = vectors[4:]
    squared_distances = ((members - pivot) ** 2).sum(axis=1)
    squared_norms = (members**2).sum(axis=1)
    annulus = Annuli(
        *np.array(
            [
                [0],
                [squared_distances.min()],
                [squared_distances.max()],
                [squared_norms.max()],
            ]
        )
    )
    assert (query_vectors @ members.T <= annulus.score_caps(query_vectors, pivot)).all()


@pytest.mark.parametrize("case", CASES)
def test_mining_matches_brute_force(spark, case):
    rows, scale = CASES[case]
    is_anchor = col("vec_id") % 2 == 0
    triples = mine_hard_negatives(
        make_embeddings(spark, rows),
        is_anchor,
        scale,
        positives=3,
        negatives=4,
        max_visitors=60,
    )
    assert values(triples) == brute_force_triples(
        quantize_valid_rows(rows, scale), 3, 4
    )


@settings(deadline=None)
@given(
    arrays(np.int64, (60, 2), elements=st.integers(-4, 4)),
    st.integers(-9, 20),
    st.integers(0, 9),
)
def test_sorted_access_handles_ties_in_every_score_window(vectors, low, width):
    ids = np.arange(60)[::-1]
    windows = [(low, low + width), (-99, 99)]
    lists, expected = SortedLists(ids, vectors), []
    for anchor_idx, anchor in enumerate(vectors[:3]):
        ranked = rank_by_similarity(
            anchor.tolist(),
            [(vec_id, row, 0) for vec_id, row in zip(ids[1:], vectors[1:].tolist())],
        )
        top_hits = [
            [hit for hit in ranked if start <= hit[1] <= end][:3]
            for start, end in windows
        ]
        anchor_hits = [
            [window, *hit] for window, hits in enumerate(top_hits) for hit in hits
        ]
        assert (
            lists.search(
                anchor[None], np.array([windows]), 3, lambda _, rows: rows > 0
            )[1:].T.tolist()
            == anchor_hits
        )
        expected += [[anchor_idx, *hit] for hit in anchor_hits]
    assert (
        lists.search(
            vectors[:3], np.array([windows] * 3), 3, lambda _, rows: rows > 0
        ).T.tolist()
        == expected
    )


def test_threshold_search_stops_early_when_few_dimensions_dominate():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 16))
    lists = SortedLists(np.arange(20_000), vectors)
    anchor = np.array([90, -70, 1] + [0] * 13)
    *_, scores = lists.search(
        anchor[None], np.array([[(0, 150_000)]]), 5, lambda _, rows: rows >= 0
    )
    assert (
        scores.tolist()
        == sorted(filter((150_000).__ge__, (vectors @ anchor).tolist()), reverse=True)[
            :5
        ]
    )
    assert lists.rows_scored < 4000


def test_threshold_search_stops_independently_per_anchor():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 16))
    lists = SortedLists(np.arange(20_000), vectors)
    anchors = np.array([[90] + [0] * 15, [0] * 16])
    anchor_idx, _, ids, _ = lists.search(
        anchors, np.array([[(0, 10**6)]] * 2), 5, lambda _, rows: rows >= 0
    )
    assert (
        ids[anchor_idx == 0].tolist()
        == np.argsort(-vectors[:, 0], kind="stable")[:5].tolist()
    )
    assert (
        ids[anchor_idx == 1].tolist() == [0, 1, 2, 3, 4]
        and 20_000 < lists.rows_scored < 20_100
    )


def test_threshold_exceeding_int64_does_not_stop_search_early():
    vectors = np.concatenate(
        [np.eye(1024, dtype=np.int64) * 2**29, np.full((1, 1024), 2**24)]
    )
    lists = SortedLists(np.arange(1025), vectors)
    windows = np.array([[(0, 2**60)]])
    assert lists.search(
        vectors[-1:], windows, 1, lambda _, rows: rows >= 0
    ).T.tolist() == [[0, 0, 1024, 2**58]]


def test_ties_between_duplicates_resolve_to_smallest_eligible_ids():
    ids = np.random.default_rng(0).permutation(5000)
    vectors = np.ones((5000, 4), np.float32)
    result = SortedLists(ids, vectors).search(
        vectors[:2],
        np.array([[(4, 4)]] * 2),
        2,
        lambda anchor_idx, rows: ids[rows] >= 3000 * anchor_idx,
    )
    assert result[2].tolist() == [0, 1, 3000, 3001]


@pytest.mark.parametrize("case", CASES)
def test_clustering_matches_brute_force(spark, case):
    rows, scale = CASES[case]
    members, clusters = cluster_vectors(
        make_embeddings(spark, rows), 9, scale, rounds=3, seed=4
    )
    expected, centroids = brute_force_clusters(
        quantize_valid_rows(rows, scale), 9, 3, 4
    )
    assert values(members) == expected
    distances_by_cluster = [
        [row[2] for row in expected if row[1] == cluster_id]
        for cluster_id in range(len(centroids))
    ]
    expected_stats = [
        (cluster_id, len(distances), sum(distances))
        for cluster_id, distances in enumerate(distances_by_cluster)
    ]
    assert values(clusters, "cluster", "size", "inertia") == expected_stats


@settings(deadline=None)
@given(
    st.sampled_from([2, 2**27]).flatmap(
        lambda n: arrays(np.int64, (30, 3), elements=st.integers(-n, n))
    )
)
def test_pruning_preserves_nearest_centroid_and_ties(vectors):
    distances = ((vectors[:, None] - vectors[:12]) ** 2).sum(axis=2)
    cluster, distance = Codebook(vectors[:12], Space(3, 2**29)).nearest(vectors)
    assert (cluster == distances.argmin(axis=1)).all() and (
        distance == distances.min(axis=1)
    ).all()


@pytest.mark.parametrize(
    "pattern", [[1] * 16, [1, -1] * 8], ids=["means differ", "deviations differ"]
)
def test_each_bound_prunes_most_distance_computations(pattern):
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 900, (3000, 1)) * pattern + rng.integers(
        -3, 4, (3000, 16)
    )
    codebook = Codebook(vectors[:100], Space(16, 4000))
    codebook.nearest(vectors.astype(np.float32))
    assert codebook.distances_computed < 3000 * 100 / 10


def test_hot_block_is_replicated_across_tasks(spark):
    def make_block_handler(entries):
        return lambda probes: [
            pa.record_batch([[len(entries)], [len(probes)]], names=["held", "served"])
        ]

    entries = spark.range(30).selectExpr("id div 10 AS block", "id")
    probes = spark.range(4000).selectExpr("1L AS block", "id AS visitor")
    tiles = visit_blocks(
        entries,
        probes,
        make_block_handler,
        "held bigint, served bigint",
        max_visitors=500,
    )
    partition_ids, entry_counts, probe_counts = zip(
        *values(tiles, "spark_partition_id()", "held", "served")
    )
    assert (
        set(entry_counts) == {10}
        and sum(probe_counts) == 4000
        and max(probe_counts) < 650
        and len(set(partition_ids)) > 3
    )


def test_quantize_rejects_norms_too_large_for_exact_results(spark):
    with pytest.raises(ValueError, match="too long"):
        quantize(make_embeddings(spark, [(1, [1e30], 0)]), 64)


def test_search_and_mining_jobs_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir), queries_sql.NEAREST_VECTORS, data_dir
    )
    assert_matches_sql(
        queries.training_triples(spark, data_dir),
        queries_sql.TRAINING_TRIPLES,
        data_dir,
    )


def test_clustering_job_matches_brute_force(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    members, centroids = brute_force_clusters(quantize_valid_rows(rows, 256), 40, 5, 2)
    inertias = [
        sum(row[2] for row in members if row[1] == cluster_id)
        for cluster_id in range(40)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]
    assert values(queries.vector_clusters(spark, data_dir)) == expected
