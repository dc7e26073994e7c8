"""Exact k-means on integer vectors, with the equal-average equal-variance search for the nearest centroid.

A vector splits into its part along (1, ..., 1), which its mean fixes, and the rest, whose length is its deviation.
Two vectors are at least as far apart as these two numbers are. So the centroids are sorted by mean and scanned
outward from the vector's own: the mean alone ends the scan on either side, mean and deviation together reject single
centroids, and only the others have their distance computed, in integers.

The inequalities are those of Lee and Chen (1994), combined as by Baek, Jeon and Sung (1997).
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit, sha2

from marketbars.llm.tables import save
from marketbars.llm.vectors import MAX_CELLS, Space, quantize, squared_norms


class Clustering(NamedTuple):
    """`members` has `vec_id`, `cluster` and squared `distance`; `clusters` has `centroid`, `size` and `inertia`."""

    members: DataFrame
    clusters: DataFrame


class Codebook:
    """Centroids in the order of their means. `distances_computed` counts the exact distances of all searches so far."""

    def __init__(self, centroids: np.ndarray, space: Space) -> None:
        levels, deviations = _project_onto_diagonal(centroids)
        self._numbers = np.argsort(levels, kind="stable")
        self._levels, self._deviations = (
            levels[self._numbers],
            deviations[self._numbers],
        )
        self._centroids = centroids[self._numbers].astype(space.exact_type)
        self._lengths = squared_norms(self._centroids)
        # Bounds are doubles. This is far more than their error, so neither a winner nor a tie is ever rejected.
        self._rounding = space.length * 1e-9
        self.distances_computed = 0

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the smallest number among ties, and the squared distance from it.

        All vectors take each step of their own scan together, and drop out of a side when it is finished for them.
        """
        (levels, deviations), lengths = _project_onto_diagonal(vectors), squared_norms(
            vectors
        )
        start = np.searchsorted(self._levels, levels)
        winner = np.zeros(len(vectors), np.int32)
        least = np.full(len(vectors), np.iinfo(np.int64).max)
        radius = np.full(len(vectors), np.inf)

        def examine(rows: np.ndarray, offset: int) -> np.ndarray:
            """Let some rows try the centroid at an offset from their start. Returns those that go on beyond it."""
            rows = rows[
                (start[rows] >= -offset) & (start[rows] < len(self._levels) - offset)
            ]
            place = start[rows] + offset
            room = radius[rows] ** 2 - (self._levels[place] - levels[rows]) ** 2
            close = (self._deviations[place] - deviations[rows]) ** 2 <= room
            tried, place = rows[close], place[close]
            products = np.einsum(
                "ij,ij->i",
                vectors.take(tried, axis=0),
                self._centroids.take(place, axis=0),
            )
            distance = (
                lengths[tried] + self._lengths[place] - 2 * products.astype(np.int64)
            )
            self.distances_computed += len(tried)
            number = self._numbers[place]
            better = (distance < least[tried]) | (
                (distance == least[tried]) & (number < winner[tried])
            )
            improved = tried[better]
            winner[improved], least[improved] = number[better], distance[better]
            radius[improved] = np.sqrt(distance[better]) + self._rounding
            return rows[room >= 0]

        upward = downward = np.arange(len(vectors))
        step = 0
        while len(upward) or len(downward):
            upward = examine(upward, step)
            downward = examine(downward, -1 - step)
            step += 1
        return winner, least


def cluster_vectors(
    embeddings: DataFrame, k: int, scale: int, *, rounds: int = 5, seed: int = 0
) -> Clustering:
    """Cluster vectors, with each component `x` as `floor(scale * x)`. The result is the same on any cluster.

    Centroids 0, 1, ... start as the `k` vectors, or all if there are fewer, with the smallest SHA-256 of
    `SEED:VEC_ID`. A round gives each vector to its nearest centroid, the smallest number among ties, and moves each
    centroid that got any to their mean, rounded down. After the last round the vectors are assigned once more.

    No vector is shuffled: a round sends one sum per centroid and task. See `vectors` for odd rows.
    """
    vectors = quantize(embeddings, scale)
    space = vectors.space
    if not 1 <= k <= MAX_CELLS // space.dims:
        raise ValueError(
            f"k must be from 1 to {MAX_CELLS // space.dims}, so that every task can hold the centroids"
        )
    rows = save(vectors.rows)
    seeds = rows.orderBy(sha2(concat(lit(f"{seed}:"), "vec_id"), 256), "vector").limit(
        k
    )
    centroids = space.matrix(seeds.toArrow()["vector"].combine_chunks()).astype(
        np.int64
    )
    for _ in range(rounds):
        centroids, before = _update_centroids(rows, centroids, space), centroids
        if np.array_equal(centroids, before):
            break

    members = save(_assign_clusters(rows, Codebook(centroids, space), space))
    measures = members.groupBy("cluster").agg(
        count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    listed = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": _to_list_array(centroids),
        }
    )
    return Clustering(
        members,
        rows.sparkSession.createDataFrame(listed)
        .join(measures, "cluster", "left")
        .fillna(0),
    )


def _assign_clusters(rows: DataFrame, codebook: Codebook, space: Space) -> DataFrame:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = codebook.nearest(space.matrix(batch["vector"]))
            yield pa.record_batch(
                [batch["vec_id"], *nearest], names=["vec_id", "cluster", "distance"]
            )

    return rows.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")


def _update_centroids(
    rows: DataFrame, centroids: np.ndarray, space: Space
) -> np.ndarray:
    codebook = Codebook(centroids, space)
    shape = centroids.shape

    def sum_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(shape[0], np.int64)
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            vectors = space.matrix(batch["vector"])
            cluster, _ = codebook.nearest(vectors)
            sizes += np.bincount(cluster, minlength=len(sizes))
            np.add.at(sums, cluster, vectors.astype(np.int64))
        used = np.flatnonzero(sizes)
        yield pa.record_batch(
            [used, sizes[used], _to_list_array(sums[used])],
            names=["cluster", "size", "sums"],
        )

    totals = (
        rows.select("vector")
        .mapInArrow(sum_members, "cluster bigint, size bigint, sums array<bigint>")
        .selectExpr("cluster", "size", "posexplode(sums) AS (dim, total)")
        .groupBy("cluster", "dim")
        .agg(F.sum("total"), F.sum("size"))
    )
    cluster, dim, total, size = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    moved = centroids.copy()
    moved[cluster, dim] = total // size
    return moved


def _project_onto_diagonal(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's mean, scaled to be its coordinate along (1, ..., 1), and its distance from that line."""
    means = vectors.mean(axis=1, dtype=np.float64)
    return means * math.sqrt(vectors.shape[1]), np.linalg.norm(
        vectors - means[:, None], axis=1
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
