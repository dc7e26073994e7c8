"""Partition each market's instruments into Voronoi cells by return similarity, to prune pairwise comparisons.

A cell holds the return vectors that are closer to its pivot than to any other. Pivots are fitted on a bounded sample,
but every instrument is assigned a `cell` and a list of cells to probe (`reach`), which includes its own.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from marketbars.operators.joins import join_on_coarse_keys
from marketbars.operators.vectors import build_calendar, to_normalized_matrix
from marketbars.schemas import INSTRUMENT, MARKET
from marketbars.session import checkpoint

# Expected size of a market's sample, and of the batches in which its instruments are assigned to cells.
SAMPLE_SIZE = 8192
MAX_CELLS = 2048

_PIVOTS_DDL = "source string, asset_class string, calendar array<int>, pivots array<double>, probes int"
_MIN_PROBES = 4
# Number of vectors compared at a time with all pivots, or with the whole sample.
_CHUNK_ROWS = 256

# Takes a sample of unit vectors and the market's instrument count; returns the pivots and the number of cells to probe.
PivotLearner = Callable[[np.ndarray, int], tuple[np.ndarray, int]]
# Takes vector-to-pivot cosine similarities, the pivots and the probe count; returns a mask of cells to probe.
ProbeSelector = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def assign_cells_for_pairs(vectors: DataFrame, threshold: float) -> DataFrame:
    """Assign cells so that any two vectors with a cosine similarity of at least `threshold` probe each other's cell.

    A vector probes a cell unless the hyperplane bisecting that cell's pivot and its own is beyond the maximum match
    distance. This pruning is lossless for any choice of pivots. It is very effective for a vector near its pivot, and
    has no effect for an outlier.
    """
    sine = math.sqrt(1 - threshold**2) + 1e-6

    def fit_pivots(sample: np.ndarray, instruments: int) -> tuple[np.ndarray, int]:
        return (
            _farthest_first_pivots(
                sample,
                min(instruments // 4 + 1, MAX_CELLS),
                covered=2 * threshold**2 - 1,
            ),
            0,
        )

    def select_probes(cosines: np.ndarray, pivots: np.ndarray, _: int) -> np.ndarray:
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * pivots[cosines.argmax(axis=1)] @ pivots.T, 0)
        )
        return (
            cosines.max(axis=1, keepdims=True) - cosines
            <= sine * pivot_distances + 1e-7
        )

    return _with_cells(vectors, fit_pivots, select_probes)


def assign_cells_for_neighbours(
    vectors: DataFrame, count: int, close: float, recall: float
) -> DataFrame:
    """Assign each market's n vectors to about sqrt(n) spherical k-means cells. Each vector probes its nearest cells.

    The probe count is tuned on the sample to achieve the target `recall` for the `count` nearest neighbours with a
    cosine similarity of at least `close`.
    """

    def select_probes(cosines: np.ndarray, _: np.ndarray, n_probes: int) -> np.ndarray:
        return _rank_cells(cosines) < n_probes

    return _with_cells(
        vectors,
        partial(_fit_centroids, count=count, close=close, recall=recall),
        select_probes,
    )


def _with_cells(
    vectors: DataFrame, fit_pivots: PivotLearner, select_probes: ProbeSelector
) -> DataFrame:
    """Fit pivots per market and assign cells, cogrouping each batch with a copy of the pivots to avoid a broadcast."""
    sizes = checkpoint(vectors.groupBy(*MARKET).agg(F.count("*").alias("instruments")))
    batches = ceil(col("instruments") / SAMPLE_SIZE)
    batched = join_on_coarse_keys(vectors, sizes, MARKET).withColumn(
        "batch", pmod(xxhash64(*INSTRUMENT), batches)
    )

    def fit_market(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("ticker").take(
            np.random.default_rng(0).permutation(len(sample))
        )
        calendar = build_calendar(sample["days"])
        pivots, n_probes = fit_pivots(
            to_normalized_matrix(sample["days"], sample["moves"], calendar),
            sample["instruments"][0].as_py(),
        )
        model = {
            "calendar": [calendar],
            "pivots": [pivots.ravel()],
            "probes": pa.array([n_probes], pa.int32()),
        }
        return pa.table({name: sample[name][:1] for name in MARKET} | model)

    def assign_batch(batch: pa.Table, model: pa.Table) -> pa.Table:
        return _assign_batch_to_cells(
            batch.drop_columns(["instruments", "batch"]), model, select_probes
        )

    pivots = (
        batched.filter("batch = 0")
        .groupBy(*MARKET)
        .applyInArrow(fit_market, _PIVOTS_DDL)
    )
    replicas = checkpoint(pivots.join(sizes, MARKET)).withColumn(
        "batch", explode(sequence(lit(0), batches - 1))
    )
    cogrouped = batched.groupBy(*MARKET, "batch").cogroup(
        replicas.groupBy(*MARKET, "batch")
    )
    output_ddl = (
        f"{vectors.schema.toNullable().toDDL()}, cell int, reach array<smallint>"
    )
    return checkpoint(cogrouped.applyInArrow(assign_batch, output_ddl))


def _assign_batch_to_cells(
    batch: pa.Table, model: pa.Table, select_probes: ProbeSelector
) -> pa.Table:
    """Add each vector's `cell` and `reach`, in chunks to avoid materializing the full batch-by-cell matrix."""
    model_days, flat_pivots = (
        model[name][0].values.to_numpy() for name in ("calendar", "pivots")
    )
    pivots = flat_pivots.reshape(-1, len(model_days))
    cells = []
    probe_lists = []
    for chunk in batch.to_batches(_CHUNK_ROWS):
        calendar = np.union1d(model_days, build_calendar(chunk["days"]))
        cosines = (
            to_normalized_matrix(chunk["days"], chunk["moves"], calendar)[
                :, np.searchsorted(calendar, model_days)
            ]
            @ pivots.T
        )
        mask = select_probes(cosines, pivots, model["probes"][0].as_py())
        offsets = np.append(0, mask.sum(axis=1).cumsum())
        cells.append(cosines.argmax(axis=1).astype(np.int32))
        probe_lists.append(
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), np.nonzero(mask)[1].astype(np.int16)
            )
        )
    assigned = batch.append_column("cell", pa.chunked_array(cells, pa.int32()))
    return assigned.append_column(
        "reach", pa.chunked_array(probe_lists, pa.list_(pa.int16()))
    )


def _farthest_first_pivots(
    sample: np.ndarray, max_pivots: int, covered: float
) -> np.ndarray:
    """Select up to `max_pivots` pivots by farthest-first traversal (Gonzalez, 1985).

    Stops early once every vector has a cosine similarity of at least `covered` with some pivot.
    """
    pivot_indices = []
    max_cosines = np.full(len(sample), -np.inf)
    while len(pivot_indices) < max_pivots and max_cosines.min() < covered:
        pivot_indices.append(max_cosines.argmin())
        max_cosines = np.maximum(max_cosines, sample @ sample[pivot_indices[-1]])
    return sample[pivot_indices]


def _fit_centroids(
    sample: np.ndarray, instruments: int, count: int, close: float, recall: float
) -> tuple:
    """Fit spherical k-means centroids and choose the probe count that achieves the target `recall`.

    Only half of the sample is used for training, so that the measured recall generalizes to unseen vectors.
    """
    training_set = sample[::2]
    centroids = training_set[: min(math.isqrt(instruments), MAX_CELLS)].copy()
    for _ in range(8):
        np.add.at(centroids, (training_set @ centroids.T).argmax(axis=1), training_set)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)

    ranks = _rank_cells(sample @ centroids.T)
    cells, probe_ranks = ranks.argmin(axis=1), [[0]]
    for start in range(0, len(sample), _CHUNK_ROWS):
        row_indices = np.arange(start, min(start + _CHUNK_ROWS, len(sample)))[:, None]
        cosines = sample[row_indices[:, 0]] @ sample.T
        np.put_along_axis(cosines, row_indices, -1, axis=1)
        nearest = np.argpartition(-cosines, min(count, len(sample) - 1), axis=1)[
            :, :count
        ]
        probe_ranks.append(
            ranks[row_indices, cells[nearest]][
                np.take_along_axis(cosines, nearest, axis=1) >= close
            ]
        )
    return centroids, max(
        int(np.quantile(np.concatenate(probe_ranks), recall, method="higher")) + 1,
        _MIN_PROBES,
    )


def _rank_cells(cosines: np.ndarray) -> np.ndarray:
    """Rank the cells for each vector by descending cosine similarity, starting at 0."""
    return np.argsort(np.argsort(-cosines, axis=1, kind="stable"), axis=1)
