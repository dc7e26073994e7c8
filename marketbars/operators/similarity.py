"""Cosine similarity search over instruments' daily returns, within one source and asset class.

Missing returns are treated as 0. Instruments are first assigned to *buckets* of candidate matches, based on
their learned cells and the start of their history. Each bucket is split into *tiles*, and a task multiplies
two tiles as dense matrices and keeps only the matches. A task therefore holds at most two tiles, and
non-matching pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from marketbars.operators.cells import (
    assign_cells_for_neighbours,
    assign_cells_for_pairs,
)
from marketbars.operators.daily import daily_window
from marketbars.operators.graphs import connected_components
from marketbars.operators.joins import join_on_coarse_keys
from marketbars.operators.ordered import preceding_frame, top_n_per_key
from marketbars.operators.ranges import period_index
from marketbars.operators.vectors import (
    build_calendar,
    return_vectors,
    to_matrix,
    to_normalized_matrix,
)
from marketbars.schemas import INSTRUMENT, MARKET
from marketbars.session import checkpoint

TILE_SIZE = 2048
MIN_SIMILARITY = 0.9
# Nearest-neighbour search: returns per sparse tile (12 bytes each) and the minimum number of buckets per market.
SPARSE_TILE_RETURNS = 4_000_000
_MIN_BUCKETS = 4
# Maximum number of matches per output batch.
_BATCH_MATCHES = 32_768

_BUCKET_KEYS = [*MARKET, "bucket"]
_MATCH_DDL = "source string, asset_class string, ticker string, other string, similarity double, shared_days bigint"
_NEIGHBOUR_DDL = "source string, asset_class string, ticker string, neighbour string, similarity double"

# Maps the cosine matrix of two tiles (-1 for excluded pairs) to the row and column indices of the selected pairs.
PairSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def correlated_pairs(
    returns: DataFrame, *, threshold: float = MIN_SIMILARITY, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return all instrument pairs with a similarity of at least `threshold`. The search is exact."""
    bucketed = _assign_exact_buckets(
        _vectors_with_periods(returns, threshold), threshold, tile_size
    )
    matches = _compare_tiles(
        bucketed, lambda cosines: np.nonzero(cosines >= threshold), tile_size
    )
    return matches.select(
        *MARKET,
        least("ticker", "other").alias("ticker_a"),
        greatest("ticker", "other").alias("ticker_b"),
        "similarity",
        "shared_days",
    )


def count_candidate_pairs(
    returns: DataFrame, *, threshold: float = MIN_SIMILARITY, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Count the `pairs` the exact search would compare per market, to estimate its cost before running it."""
    bucketed = _assign_exact_buckets(
        _vectors_with_periods(returns, threshold), threshold, tile_size
    )
    sizes = bucketed.groupBy(*_BUCKET_KEYS).agg(
        expr("count_if(NOT visitor) AS home"), expr("count_if(visitor) AS away")
    )
    return sizes.groupBy(*MARKET).agg(
        expr("sum(home * (home - 1) div 2 + home * away) AS pairs")
    )


def correlation_clusters(
    returns: DataFrame, *, threshold: float = MIN_SIMILARITY, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Label each instrument with the lowest ticker and the size of its connected component in the match graph.

    Each task emits only a spanning forest of its matches, so a large group of near-duplicates does not produce
    an edge for every pair.
    """
    vectors = _vectors_with_periods(returns, threshold)
    bucketed = _assign_exact_buckets(vectors, threshold, tile_size)
    edges = _compare_tiles(
        bucketed, lambda cosines: _spanning_forest(cosines >= threshold), tile_size
    )
    components = connected_components(
        edges.withColumnsRenamed({"ticker": "src", "other": "dst"}), MARKET
    )
    members = checkpoint(components.toDF(*INSTRUMENT, "cluster_ticker"))
    members_with_size = members.join(
        members.groupBy(*MARKET, "cluster_ticker").count(), [*MARKET, "cluster_ticker"]
    )
    return vectors.join(members_with_size, INSTRUMENT, "left").select(
        *INSTRUMENT,
        coalesce("cluster_ticker", "ticker").alias("cluster_ticker"),
        coalesce("count", lit(1)).alias("cluster_size"),
    )


def nearest_instruments(
    returns: DataFrame,
    *,
    count: int = 5,
    close: float = 0.5,
    recall: float = 0.98,
    tile_size: int = TILE_SIZE,
    tile_returns: int = SPARSE_TILE_RETURNS,
) -> DataFrame:
    """Return up to `count` nearest neighbours with positive similarity per instrument, most similar first.

    Similarities are exact, but the search is approximate. Each instrument probes only its nearest cells. The number
    of probes is tuned on a sample of the market to achieve `recall` for neighbours with a similarity of `close`.

    Cells are grouped into a few large buckets, and a vector is shuffled to a bucket once, however many cells it
    probes there. A task holds two sparse tiles of at most about `tile_returns` returns each, and multiplies
    `tile_size` vectors from each at a time.
    """
    nonzero_vectors = return_vectors(returns).filter("exists(moves, move -> move != 0)")
    bucketed = _assign_cell_buckets(
        assign_cells_for_neighbours(nonzero_vectors, count, close, recall), tile_returns
    )

    def search(tile_pair: pa.Table) -> pa.Table:
        return _tile_pair_neighbours(tile_pair, count, tile_size)

    matches = _group_by_tile_pair(
        bucketed, size("days"), tile_returns, "cell", "reach"
    ).applyInArrow(search, _NEIGHBOUR_DDL)
    candidates = matches.groupBy(*INSTRUMENT, "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    nearest = top_n_per_key(
        candidates, INSTRUMENT, [desc("similarity"), "neighbour"], count
    )
    return nearest.select(*INSTRUMENT, "neighbour", "rank", "similarity")


def _vectors_with_periods(returns: DataFrame, threshold: float) -> DataFrame:
    """Build return vectors with the range of periods in which a later vector can start and still match them.

    `first_period` contains the vector's first non-zero return, and is null if there is none. `last_period`
    contains the last day whose suffix of the vector still has at least `threshold` times the full L2 norm.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    squared_return = col("log_return") * col("log_return")
    prefix_sum = coalesce(
        F.sum(squared_return).over(preceding_frame(daily_window())), lit(0.0)
    )
    squared_norm = F.sum(squared_return).over(Window.partitionBy(*INSTRUMENT))
    tolerance = 1e-9
    return return_vectors(
        returns.withColumn(
            "enough_left", prefix_sum <= squared_norm * (1 - threshold**2 + tolerance)
        ),
        period_index(F.min(when(squared_return > 0, col("day")))).alias("first_period"),
        period_index(F.max(when(col("enough_left"), col("day")))).alias("last_period"),
    )


def _assign_exact_buckets(
    vectors: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Assign vectors to buckets so that every matching pair is compared exactly once.

    A pair's cosine is bounded by the earlier vector's normalized suffix norm at the start of the later one (Bayardo
    et al., 2007). An instrument therefore has its primary bucket in `first_period` and is replicated (`visitor`)
    through `last_period`. Each period's cells are grouped into buckets of about one tile, and an instrument is sent
    only to buckets with a cell in its `reach`. Matches within a period probe each other's cells, so there it is
    enough to replicate to higher-numbered buckets.
    """
    with_cells = assign_cells_for_pairs(
        vectors.filter("first_period IS NOT NULL"), threshold
    )
    by_period = with_cells.groupBy(*MARKET, col("first_period").alias("period"))
    bucket_counts = by_period.agg(ceil(F.count("*") / tile_size).alias("width"))
    exploded = with_cells.withColumn(
        "period", explode(sequence("first_period", "last_period"))
    )
    primary_bucket = expr("shiftleft(bigint(first_period), 32) + cell % width")
    bucket = col("bucket")
    probed = expr(
        "array_distinct(transform(reach, other -> shiftleft(bigint(period), 32) + other % width))"
    )
    bucketed = join_on_coarse_keys(
        exploded, bucket_counts, [*MARKET, "period"]
    ).withColumn("bucket", explode(probed))
    return bucketed.filter(bucket >= primary_bucket).withColumn(
        "visitor", bucket > primary_bucket
    )


def _assign_cell_buckets(vectors: DataFrame, tile_returns: int) -> DataFrame:
    """Emit each vector once per bucket containing a cell it probes, with `reach` filtered to that bucket's cells."""
    # Target half a tile per bucket so that skewed buckets still fit in one tile.
    num_buckets = greatest(
        ceil(2 * F.sum(size("days")) / tile_returns), lit(_MIN_BUCKETS)
    )
    return (
        join_on_coarse_keys(
            vectors, vectors.groupBy(*MARKET).agg(num_buckets.alias("width")), MARKET
        )
        .withColumn(
            "bucket",
            explode(expr("array_distinct(transform(reach, other -> other % width))")),
        )
        .withColumn("reach", expr("filter(reach, other -> other % width = bucket)"))
        .withColumn("visitor", expr("cell % width != bucket"))
    )


def _compare_tiles(
    bucketed: DataFrame, select_pairs: PairSelector, tile_size: int
) -> DataFrame:
    """Compare each bucket's primary vectors with each other and with its replicas, filtering with `select_pairs`."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _iter_match_batches(pa.Table.from_batches(batches), select_pairs)

    return _group_by_tile_pair(bucketed, lit(1), tile_size).applyInArrow(
        compare, _MATCH_DDL
    )


def _group_by_tile_pair(
    bucketed: DataFrame, weight: Column, tile_weight: int, *extra_columns: str
) -> GroupedData:
    """Split buckets into tiles with a total weight of at most about `tile_weight`, and group rows by tile pair.

    Primary tiles are numbered before replica tiles. Each task pairs a primary tile with itself or a later tile.
    """
    is_replica = col("visitor")
    tile = col("tile")
    partner = col("partner")

    def count_tiles(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)) / tile_weight)

    def hash_to_tile(count_column: str) -> Column:
        return pmod(xxhash64("ticker"), col(count_column))

    tile_counts = bucketed.groupBy(*_BUCKET_KEYS).agg(
        count_tiles(~is_replica).alias("home"), count_tiles(is_replica).alias("away")
    )
    num_partners = col("home") + when(is_replica, 0).otherwise(col("away"))
    tiled = (
        join_on_coarse_keys(bucketed, tile_counts.filter("home > 0"), _BUCKET_KEYS)
        .withColumn(
            "tile",
            when(is_replica, col("home") + hash_to_tile("away")).otherwise(
                hash_to_tile("home")
            ),
        )
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .select(
            *_BUCKET_KEYS,
            least(tile, partner).alias("left"),
            greatest(tile, partner).alias("right"),
            *("tile", "ticker", "days", "moves", *extra_columns),
        )
    )
    return tiled.groupBy(*_BUCKET_KEYS, "left", "right")


def _iter_match_batches(
    tile_pair: pa.Table, select_pairs: PairSelector
) -> Iterator[pa.RecordBatch]:
    """Yield the selected pairs in small batches, since two tiles of near-duplicates produce millions of matches."""
    calendar = build_calendar(tile_pair["days"])
    left, right = (
        tile_pair.filter(pc.equal(tile_pair["tile"], tile_pair[side]))
        for side in ("left", "right")
    )
    cosines = (
        to_normalized_matrix(left["days"], left["moves"], calendar)
        @ to_normalized_matrix(right["days"], right["moves"], calendar).T
    )
    if tile_pair["left"][0] == tile_pair["right"][0]:
        cosines[np.tri(len(cosines), dtype=bool)] = -1
    selected = select_pairs(cosines)
    right_days = to_matrix(right["days"], None, calendar)
    for start in range(0, len(selected[0]), _BATCH_MATCHES):
        rows, columns = (
            indices[start : start + _BATCH_MATCHES] for indices in selected
        )
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        shared_days = (
            to_matrix(left["days"].take(unique_rows), None, calendar) @ right_days.T
        )
        yield from (
            left.select(INSTRUMENT)
            .take(rows)
            .append_column("other", right["ticker"].take(columns))
            .append_column(
                "similarity", pa.array(np.minimum(cosines[rows, columns], 1))
            )
            .append_column(
                "shared_days", pa.array(shared_days[inverse, columns].astype(np.int64))
            )
            .to_batches()
        )


def _spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a spanning forest of a bipartite adjacency matrix, as row and column indices."""
    adjacency = adjacency.copy()
    rows, columns = [], []
    for root in np.flatnonzero(adjacency.any(axis=1)):
        stack = [(root, adjacency[root].copy())]
        adjacency[root] = False
        unvisited = np.ones(adjacency.shape[1], dtype=bool)
        while stack:
            row, is_adjacent = stack.pop()
            for column in np.flatnonzero(is_adjacent & unvisited):
                adjacent_rows = np.flatnonzero(adjacency[:, column])
                stack.extend(zip(adjacent_rows, adjacency[adjacent_rows]))
                adjacency[adjacent_rows], unvisited[column] = False, False
                rows += [row, *adjacent_rows]
                columns += [column] * (len(adjacent_rows) + 1)
    return np.array(rows, dtype=np.int64), np.array(columns, dtype=np.int64)


def _tile_pair_neighbours(tile_pair: pa.Table, count: int, tile_size: int) -> pa.Table:
    """Find each vector's top `count` neighbours in the other tile, among pairs where either probes the other's cell."""
    top_scores = np.zeros((len(tile_pair), count))
    top_indices = np.full((len(tile_pair), count), -1)
    ticker_order = pc.sort_indices(tile_pair["ticker"]).to_numpy()
    days, returns = (tile_pair[name].combine_chunks() for name in ("days", "moves"))
    calendar = build_calendar(days)

    def iter_normalized_batches(
        rows: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(rows), tile_size):
            batch = rows[start : start + tile_size]
            yield batch, to_normalized_matrix(
                days.take(ticker_order[batch]),
                returns.take(ticker_order[batch]),
                calendar,
            )

    for cell_rows, query_rows in _iter_cell_candidates(
        tile_pair.select(["tile", "left", "right", "cell", "reach"]).take(ticker_order)
    ):
        for columns, right_matrix in iter_normalized_batches(cell_rows):
            for rows, left_matrix in iter_normalized_batches(query_rows):
                cosines = left_matrix @ right_matrix.T
                cosines[rows[:, None] == columns] = -1
                _update_top_k(top_scores, top_indices, columns, rows, cosines.T.copy())
                _update_top_k(top_scores, top_indices, rows, columns, cosines)
    matches = np.nonzero(top_scores > 0)
    return (
        tile_pair.select(INSTRUMENT)
        .take(ticker_order[matches[0]])
        .append_column(
            "neighbour", tile_pair["ticker"].take(ticker_order[top_indices[matches]])
        )
        .append_column("similarity", pa.array(np.minimum(top_scores[matches], 1)))
    )


def _iter_cell_candidates(
    tile_pair: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each tile and cell, yield the indices of the cell's rows and of the other tile's rows that probe it."""
    tiles = tile_pair["tile"].to_numpy()
    cells = tile_pair["cell"].to_numpy()
    probes = tile_pair["reach"].combine_chunks()
    query_rows = pc.list_parent_indices(probes).to_numpy()
    probed_cells = pc.list_flatten(probes).to_numpy()
    tile_ids = tile_pair["left"][0].as_py(), tile_pair["right"][0].as_py()
    for target_tile, query_tile in sorted({tile_ids, tile_ids[::-1]}):
        in_query_tile = tiles[query_rows] == query_tile
        for cell in np.intersect1d(
            cells[tiles == target_tile], probed_cells[in_query_tile]
        ):
            yield np.flatnonzero((tiles == target_tile) & (cells == cell)), query_rows[
                in_query_tile & (probed_cells == cell)
            ]


def _update_top_k(
    top_scores: np.ndarray,
    top_indices: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    cosines: np.ndarray,
) -> None:
    """Merge the rows-by-columns `cosines` into `top_scores` and `top_indices` in place. Overwrites `cosines`."""
    scores = [top_scores[rows]]
    indices = [top_indices[rows]]
    for _ in range(top_scores.shape[1]):
        max_positions = np.arange(len(rows)), cosines.argmax(axis=1)
        indices.append(columns[max_positions[1]][:, None])
        scores.append(
            np.where(
                (indices[0] == indices[-1]).any(axis=1), -1, cosines[max_positions]
            )[:, None]
        )
        cosines[max_positions] = -np.inf
    scores = np.hstack(scores)
    indices = np.hstack(indices)
    top_k = np.lexsort((indices, -scores))[:, : top_scores.shape[1]]
    top_scores[rows], top_indices[rows] = np.take_along_axis(
        scores, top_k, 1
    ), np.take_along_axis(indices, top_k, 1)
