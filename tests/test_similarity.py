"""Tests comparing similarity search with brute force, using small tiles so that buckets are split many times."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from marketbars.operators.similarity import (
    _iter_match_batches,
    _assign_cell_buckets,
    count_candidate_pairs,
    correlated_pairs,
    correlation_clusters,
    nearest_instruments,
)
from marketbars.queries import analytics, analytics_sql
from marketbars.schemas import INSTRUMENT, INSTRUMENT_DDL
from tests.support import make_df, run_sql, values

INSTRUMENTS, DAYS = 400, 260


def ticker(index):
    return f"T{index:03}"


@pytest.fixture(scope="module")
def moves():
    """Generate returns with correlated groups, varying history lengths, many exact duplicates, and one all-zero series."""
    rng = np.random.default_rng(0)
    group_returns = rng.normal(size=(60, DAYS))
    noise = rng.normal(size=(INSTRUMENTS, DAYS)) * rng.choice(
        [0.1, 0.3, 0.9], size=(INSTRUMENTS, 1)
    )
    matrix = (group_returns[rng.integers(60, size=INSTRUMENTS)] + noise) / 100
    matrix[
        np.arange(DAYS) < rng.choice([0, 20, 40, 100, 120], size=(INSTRUMENTS, 1))
    ] = np.nan
    matrix[1:40], matrix[-1] = matrix[0], 0
    return matrix


@pytest.fixture(scope="module")
def cosines(moves):
    filled = np.nan_to_num(moves)
    unit_vectors = filled / np.maximum(
        np.linalg.norm(filled, axis=1, keepdims=True), 1e-30
    )
    return unit_vectors @ unit_vectors.T - 2 * np.eye(INSTRUMENTS)


@pytest.fixture(scope="module")
def returns(spark, moves):
    rows = [
        (
            "s",
            "c",
            ticker(row),
            date(2024, 1, 1) + timedelta(days=int(day)),
            moves[row, day],
        )
        for row, day in np.argwhere(~np.isnan(moves))
    ]
    return make_df(spark, f"{INSTRUMENT_DDL}, day date, log_return double", rows)


@pytest.mark.parametrize("tile_size", [25, 2048])
def test_correlated_pairs_match_brute_force(returns, moves, cosines, tile_size):
    actual = values(
        correlated_pairs(returns, tile_size=tile_size),
        "ticker_a",
        "ticker_b",
        "shared_days",
        "similarity",
    )
    assert actual == [
        (
            ticker(a),
            ticker(b),
            np.sum(~np.isnan(moves[a] + moves[b])),
            pytest.approx(cosines[a, b]),
        )
        for a, b in np.argwhere(np.triu(cosines >= 0.9))
    ]


@pytest.mark.parametrize("tile_size", [25, 2048])
def test_clusters_are_connected_components(returns, cosines, tile_size):
    reachability = np.linalg.matrix_power(
        (cosines >= 0.9) | np.eye(INSTRUMENTS, dtype=bool), INSTRUMENTS
    )
    actual = values(
        correlation_clusters(returns, tile_size=tile_size),
        "ticker",
        "cluster_ticker",
        "cluster_size",
    )
    assert actual == [
        (ticker(n), ticker(row.argmax()), row.sum())
        for n, row in enumerate(reachability)
    ]


@pytest.mark.parametrize("tile_size", [20, 100])
def test_nearest_neighbours_have_high_recall_and_exact_similarity(
    returns, cosines, tile_size
):
    actual = values(
        nearest_instruments(returns, tile_size=tile_size),
        "ticker",
        "rank",
        "neighbour",
        "similarity",
    )
    similarities = np.zeros((INSTRUMENTS, 5))
    for query_ticker, rank, neighbour, similarity in actual:
        assert similarity == pytest.approx(
            cosines[int(query_ticker[1:]), int(neighbour[1:])]
        )
        similarities[int(query_ticker[1:]), rank - 1] = similarity
    exact_top_k = -np.sort(-cosines, axis=1)[:, :5]
    hits = (similarities >= np.maximum(exact_top_k[:, -1:] - 1e-12, 0.5)).sum()
    assert hits >= 0.97 * (exact_top_k >= 0.5).sum()
    assert (np.diff(similarities, axis=1) <= 0).all()


def test_vector_is_replicated_once_per_bucket_regardless_of_probe_count(spark):
    vectors = spark.range(200).selectExpr(
        "'s' AS source",
        "'c' AS asset_class",
        "string(id) AS ticker",
        "sequence(1, 50) AS days",
        "int(id % 100) AS cell",
        "sequence(0, 99) AS reach",
    )
    bucketed = _assign_cell_buckets(vectors, tile_returns=10_000)
    assert bucketed.count() == 4 * 200 and bucketed.filter("NOT visitor").count() == 200
    assert values(bucketed.filter("ticker = '7'"), "explode(reach)") == list(range(100))


def test_neighbours_are_independent_of_tile_size(returns):
    expected, actual = (
        values(
            nearest_instruments(returns, **tile_options), "ticker", "rank", "similarity"
        )
        for tile_options in ({}, {"tile_size": 7, "tile_returns": 5000})
    )
    assert actual == [
        (query_ticker, rank, pytest.approx(similarity))
        for query_ticker, rank, similarity in expected
    ]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_nearest_instruments_recalls_90_percent_of_close_neighbours(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    ground_truth = run_sql(
        f"FROM ({analytics_sql.NEAREST_INSTRUMENTS}) WHERE similarity >= 0.5", input_dir
    ).to_pylist()
    actual = values(
        analytics.approx_nearest_instruments(spark, input_dir),
        *INSTRUMENT,
        "round(similarity, 9)",
    )
    expected = Counter(
        (*(row[name] for name in INSTRUMENT), round(row["similarity"], 9))
        for row in ground_truth
    )
    assert ground_truth and (expected - Counter(actual)).total() <= 0.1 * len(
        ground_truth
    )


def test_candidate_pairs_grow_subquadratically_for_aligned_histories(spark):
    def generate_market(size):
        rng = np.random.default_rng(size)
        matrix = rng.normal(size=(size // 10, 60)).repeat(10, axis=0) + rng.normal(
            scale=0.33, size=(size, 60)
        )
        rows = [
            ("s", "c", ticker(n), date(2024, 1, 1) + timedelta(day), r)
            for (n, day), r in np.ndenumerate(matrix)
        ]
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        return make_df(
            spark, f"{INSTRUMENT_DDL}, day date, log_return double", rows
        ), np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)

    (small_df, _), (large_df, match_mask) = generate_market(250), generate_market(1000)
    (small_count,), (large_count,) = (
        values(count_candidate_pairs(df, tile_size=25), "pairs")
        for df in (small_df, large_df)
    )
    assert large_count < 6 * small_count and large_count < 0.1 * 1000 * 999 / 2
    assert correlated_pairs(large_df, tile_size=25).count() == match_mask.sum() > 1000


def test_duplicate_vector_matches_are_yielded_in_memory_bounded_batches():
    size = 1000
    lengths = 40 + np.arange(size) % 3
    constants = {"source": "s", "asset_class": "c", "left": 0, "right": 0, "tile": 0}
    vectors = pa.table(
        {name: [value] * size for name, value in constants.items()}
        | {"ticker": list(map(str, range(size)))}
        | {"days": list(map(np.arange, lengths)), "moves": list(map(np.ones, lengths))}
    )
    shared_days = np.zeros((size, size), dtype=int)
    baseline_bytes = pa.total_allocated_bytes()
    for batch in _iter_match_batches(
        vectors, lambda cosines: np.nonzero(cosines >= 0.9)
    ):
        assert pa.total_allocated_bytes() - baseline_bytes < 5_000_000
        rows, columns = (
            batch[name].cast("int32").to_numpy() for name in ("ticker", "other")
        )
        np.add.at(shared_days, (rows, columns), batch["shared_days"].to_numpy())
    assert (shared_days == np.triu(np.minimum.outer(lengths, lengths), 1)).all()
