"""Exact top-k inner product search using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot, and the index is the table sorted by that key.
A contiguous range of rows with the same pivot forms an annulus. By the triangle inequality, the distance from a query
to an annulus is a lower bound on its distance to any vector inside, which gives an upper bound on their scores. A query
scans annuli in descending order of this bound and stops at the first that cannot beat its k-th result.

Pruning happens at two levels. Spark routes each query to a growing number of index blocks per round, and within a block
a task does the same with narrow annuli. With clustered vectors most blocks are skipped. Vectors spread uniformly over
many dimensions cannot be pruned, and the search degrades to a blockwise full scan.

The index key follows Jagadish et al., "iDistance" (TODS 2005).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr

from marketbars.llm.tables import save, with_row_numbers
from marketbars.llm.vectors import (
    MAX_CELLS,
    MAX_QUERIES_PER_BLOCK,
    IntegerVectors,
    TopKAccumulator,
    Space,
    ranks_before,
    quantize,
    row_slices,
    squared_norms,
    visit_blocks,
    geometric_ranges,
)
from marketbars.operators.ordered import top_n_per_key

# Maximum number of routing zones (groups of adjacent blocks). This bounds the index metadata held by each task.
MAX_ZONES = 1 << 14

_ROWS_PER_PIVOT = 256
_SAMPLE_PER_PIVOT = 16
_ANNULUS_ROWS = 512
_NO_THRESHOLD = np.iinfo(np.int64).min
_HEADER_SCHEMA = (
    "pivots array<array<bigint>>, blocks bigint, scale bigint, dims int, length double"
)
_RESULT_COLUMNS = ["visitor", "query_id", "vec_id", "score"]
_RESULT_SCHEMA = ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS)


class Annuli(NamedTuple):
    """Statistics per index range: the pivot, the min and max squared distance to it, and the max squared norm."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    squared_length: np.ndarray

    def score_caps(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        query_sq_norms = squared_norms(queries)[:, None]
        pivot_sq_norms = squared_norms(pivots)[self.pivot]
        pivot_scores = (queries @ pivots.T).astype(np.int64)[:, self.pivot]
        pivot_distance = np.sqrt(query_sq_norms + pivot_sq_norms - 2 * pivot_scores)
        outer_radius = np.sqrt(self.outer)
        min_distance = np.maximum(
            np.maximum(
                np.sqrt(self.inner) - pivot_distance, pivot_distance - outer_radius
            ),
            0,
        )
        # 2 q.x = |q|^2 + |x|^2 - |q - x|^2, and also q.x = q.p + q.(x - p).
        bounds = np.minimum(
            (query_sq_norms + self.squared_length - min_distance**2) / 2,
            pivot_scores + np.sqrt(query_sq_norms) * outer_radius,
        )
        tolerance = (query_sq_norms + pivot_sq_norms + self.squared_length) * 1e-12
        return np.floor(bounds + tolerance).astype(np.int64)


@dataclass(frozen=True)
class PivotIndex:
    """A persisted table of vector `entries`, sorted by `pivot` and squared `distance` and partitioned into `blocks`."""

    entries: DataFrame
    pivots: pa.Array
    blocks: int
    scale: int
    space: Space

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        max_zones: int = MAX_ZONES,
        max_visitors: int = MAX_QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Find the `k` vectors with the highest integer inner product for each query, or all if there are fewer.

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties are broken by the smaller id, and vectors with
        the same id as the query are excluded. Duplicate queries each get results; see `vectors` for other edge cases.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        query_vectors = quantize(queries, self.scale)
        space = self.space | query_vectors.space
        pivots = space.matrix(self.pivots)
        blocks_per_zone = math.ceil(self.blocks / max_zones) or 1
        router = _Router(
            self.entries.withColumn("zone", expr(f"block div {blocks_per_zone}")),
            pivots,
            space,
        )
        zone_blocks_expr = f"sequence(zone * {blocks_per_zone}, least((zone + 1) * {blocks_per_zone}, {self.blocks}) - 1)"
        block_factory = partial(_Block, pivots=pivots, space=space, k=k)

        active_queries = save(
            query_vectors.rows.selectExpr(
                "monotonically_increasing_id() AS visitor",
                "vec_id AS query_id",
                "vector",
            )
        )
        top_k = queries.sparkSession.range(0).selectExpr(
            *(f"id AS {name}" for name in _RESULT_COLUMNS), "int(id) AS rank"
        )
        for rank_range in geometric_ranges(router.zones, factor=16):
            thresholds = top_k.filter(col("rank") == k).selectExpr(
                "visitor", "score AS bar_score", "vec_id AS bar_id"
            )
            with_thresholds = active_queries.join(thresholds, "visitor", "left").fillna(
                {"bar_score": int(_NO_THRESHOLD), "bar_id": 0}
            )
            routed = save(router.route(with_thresholds, *rank_range))
            if routed.isEmpty():
                break
            block_queries = routed.selectExpr(
                *with_thresholds.columns, "explode(zones) AS zone"
            ).selectExpr(
                *with_thresholds.columns, f"explode({zone_blocks_expr}) AS block"
            )
            candidates = visit_blocks(
                self.entries,
                block_queries,
                block_factory,
                _RESULT_SCHEMA,
                max_visitors=max_visitors,
            )
            top_k = save(
                top_n_per_key(
                    candidates.union(top_k.select(_RESULT_COLUMNS)),
                    ["visitor"],
                    [desc("score"), "vec_id"],
                    k,
                )
            )
            active_queries = routed.select(active_queries.columns)
        return top_k.select("query_id", "rank", "vec_id", "score")

    def save(self, path: str) -> None:
        """Write the index to a new directory so that later jobs can search it without rebuilding it."""
        self.entries.write.parquet(f"{path}/entries")
        header = (
            self.pivots.to_pylist(),
            self.blocks,
            self.scale,
            self.space.dims,
            self.space.length,
        )
        self.entries.sparkSession.createDataFrame([header], _HEADER_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/header")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by `save`."""
        pivots, blocks, scale, *space = spark.read.parquet(f"{path}/header").first()
        return cls(
            spark.read.parquet(f"{path}/entries"),
            pa.array(pivots),
            blocks,
            scale,
            Space(*space),
        )


def build_pivot_index(
    embeddings: DataFrame,
    scale: int,
    *,
    max_pivots: int = 1024,
    max_block_rows: int | None = None,
) -> PivotIndex:
    """Build an index over all vectors, quantizing each component `x` to `floor(scale * x)`.

    Pivots are fitted on a sample of about 16 vectors per pivot. They affect how much a search can prune, but never its
    results. Blocks have equal row counts, so a skewed pivot is spread across many tasks.
    """
    vectors = quantize(embeddings, scale)
    space = vectors.space
    pivots = _fit_pivots(vectors, max_pivots)

    @arrow_udf("pivot int, distance bigint, squared_length bigint")
    def compute_index_key(vector: pa.Array) -> pa.Array:
        matrix = space.matrix(vector)
        columns = [
            *_find_nearest_pivots(matrix, space.matrix(pivots)),
            squared_norms(matrix),
        ]
        return pa.StructArray.from_arrays(
            columns, ["pivot", "distance", "squared_length"]
        )

    keyed = vectors.rows.withColumn(
        "key", compute_index_key.asNondeterministic()("vector")
    )
    numbered = save(
        keyed.selectExpr(
            "vec_id", "vector", "key.*", "monotonically_increasing_id() AS row"
        )
    )
    block_rows = vectors.block_rows(max_block_rows)
    ordered = with_row_numbers(numbered, "row", "pivot", "distance", "vec_id", "row")
    entries = ordered.withColumn("block", expr(f"row div {block_rows}")).drop("row")
    return PivotIndex(
        entries, pivots, math.ceil(vectors.count / block_rows), scale, space
    )


def _fit_pivots(
    vectors: IntegerVectors, max_pivots: int, iterations: int = 4
) -> pa.Array:
    """Fit pivots with k-means on a sample. Centroids are rounded so that distances to them are exact on any machine."""
    space = vectors.space
    max_pivots_in_memory = MAX_CELLS // (space.dims * _SAMPLE_PER_PIVOT)
    num_pivots = max(
        1,
        min(
            math.ceil(vectors.count / _ROWS_PER_PIVOT), max_pivots, max_pivots_in_memory
        ),
    )
    sample_size = num_pivots * _SAMPLE_PER_PIVOT
    sampled_rows = (
        vectors.rows.sample(min(1.0, sample_size / max(vectors.count, 1)), seed=0)
        .limit(2 * sample_size)
        .select("vector")
    )
    sample = np.random.default_rng(0).permutation(
        space.matrix(sampled_rows.toArrow()["vector"].combine_chunks())
    )
    pivots = (
        np.unique(sample[:num_pivots], axis=0)
        if len(sample)
        else np.zeros((1, space.dims), space.exact_type)
    )
    for _ in range(iterations):
        nearest, _ = _find_nearest_pivots(sample, pivots)
        for pivot in np.unique(nearest):
            pivots[pivot] = np.rint(
                sample[nearest == pivot].mean(axis=0, dtype=np.float64)
            )
    return pa.array(pivots.astype(np.int64).tolist())


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest pivot and the squared distance to it."""
    nearest = np.empty(len(vectors), np.int32)
    distance = squared_norms(vectors)
    for rows in row_slices(len(vectors), len(pivots)):
        partial_distances = squared_norms(pivots) - 2 * (
            vectors[rows] @ pivots.T
        ).astype(np.int64)
        nearest[rows] = partial_distances.argmin(axis=1)
        distance[rows] += partial_distances.min(axis=1)
    return nearest, distance


def _numbers(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [np.array(rows[name]) for name in names]


class _Router:
    """Routes queries to zones. Stores one annulus per (zone, pivot) pair, at most zones + pivots in total."""

    def __init__(self, entries: DataFrame, pivots: np.ndarray, space: Space) -> None:
        zone_stats = entries.groupBy("zone", "pivot").agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("squared_length").alias("squared_length"),
            F.min("vec_id").alias("first_id"),
        )
        zone, first_id, *annuli = _numbers(
            zone_stats.toArrow().sort_by("zone"), "zone", "first_id", *Annuli._fields
        )
        self._annuli = Annuli(*annuli)
        self._pivots = pivots
        self._space = space
        self._starts = np.flatnonzero(np.diff(zone, prepend=-1))
        self._first_id = np.minimum.reduceat(first_id, self._starts)
        self.zones = len(self._starts)

    def route(self, queries: DataFrame, start: int, stop: int) -> DataFrame:
        """Add `zones`: the zones ranked in `[start, stop)` by score bound that may beat the query's top-k threshold.

        A query with no such zones cannot have any at later ranks either, so it is complete and is filtered out.
        """

        @arrow_udf("array<bigint>")
        def select_zones(
            vector: pa.Array, threshold_score: pa.Array, threshold_id: pa.Array
        ) -> pa.Array:
            matrix = self._space.matrix(vector)
            thresholds = np.stack([threshold_score, threshold_id])[:, :, None]
            slices = row_slices(len(matrix), 4 * len(self._annuli.pivot))
            return pa.concat_arrays(
                [
                    self._due(matrix[rows], thresholds[:, rows], slice(start, stop))
                    for rows in slices
                ]
            )

        routed = queries.withColumn(
            "zones", select_zones.asNondeterministic()("vector", "bar_score", "bar_id")
        )
        return routed.filter("size(zones) > 0")

    def _due(self, queries: np.ndarray, bars: np.ndarray, places: slice) -> pa.Array:
        bounds = np.maximum.reduceat(
            self._annuli.score_caps(queries, self._pivots), self._starts, axis=1
        )
        zones = np.lexsort((np.broadcast_to(self._first_id, bounds.shape), -bounds))[
            :, places
        ]
        should_scan = ranks_before(
            np.take_along_axis(bounds, zones, axis=1), self._first_id[zones], *bars
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *should_scan.sum(axis=1)], dtype=np.int32), zones[should_scan]
        )


class _Block:
    """Searches one index block within a task, splitting it into narrow annuli for pruning."""

    def __init__(
        self, entries: pa.RecordBatch, pivots: np.ndarray, space: Space, k: int
    ) -> None:
        entries = entries.sort_by(
            [(name, "ascending") for name in ("pivot", "distance", "vec_id")]
        )
        self._pivots = pivots
        self._space = space
        self._k = k
        self._vectors = space.matrix(entries["vector"])
        self._ids, pivot, distance, squared_length = _numbers(
            entries, "vec_id", "pivot", "distance", "squared_length"
        )
        offset_in_pivot = np.arange(len(pivot)) - np.searchsorted(pivot, pivot)
        starts = np.flatnonzero(offset_in_pivot % _ANNULUS_ROWS == 0)
        self._edges = np.append(starts, len(pivot))
        self._first_id = np.minimum.reduceat(self._ids, starts)
        outer = distance[self._edges[1:] - 1]
        self._annuli = Annuli(
            pivot[starts],
            distance[starts],
            outer,
            np.maximum.reduceat(squared_length, starts),
        )

    def __call__(self, query_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        width = max(_ANNULUS_ROWS, len(self._edges), len(self._pivots))
        return (
            self._search(query_batch[rows])
            for rows in row_slices(len(query_batch), 4 * width)
        )

    def _search(self, query_batch: pa.RecordBatch) -> pa.RecordBatch:
        queries = self._space.matrix(query_batch["vector"])
        query_key, query_id, *thresholds = _numbers(
            query_batch, "visitor", "query_id", "bar_score", "bar_id"
        )
        top_k = TopKAccumulator(self._k, *thresholds)
        bounds = self._annuli.score_caps(queries, self._pivots)
        rank = np.argsort(
            np.lexsort((np.broadcast_to(self._first_id, bounds.shape), -bounds))
        )
        for start, stop in geometric_ranges(bounds.shape[1], factor=4):
            can_improve = ranks_before(
                bounds, self._first_id, top_k.bar_score[:, None], top_k.bar_id[:, None]
            )
            should_scan = can_improve & (rank >= start) & (rank < stop)
            if not should_scan.any():
                break
            for annulus in np.flatnonzero(should_scan.any(axis=0)):
                active_idx = np.flatnonzero(should_scan[:, annulus])
                rows = slice(*self._edges[annulus : annulus + 2])
                scores = queries[active_idx] @ self._vectors[rows].T
                hits = np.flatnonzero(
                    scores >= top_k.bar_score[active_idx, None].astype(scores.dtype)
                )
                query_idx = active_idx[hits // scores.shape[1]]
                vec_id = self._ids[rows][hits % scores.shape[1]]
                not_self = vec_id != query_id[query_idx]
                top_k.offer(
                    query_idx[not_self],
                    vec_id[not_self],
                    scores.ravel()[hits[not_self]].astype(np.int64),
                )
            top_k.settle()
        query_idx, vec_id, score = top_k.settle()
        return pa.record_batch(
            [query_key[query_idx], query_id[query_idx], vec_id.copy(), score.copy()],
            names=_RESULT_COLUMNS,
        )
