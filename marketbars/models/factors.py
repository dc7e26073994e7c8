"""Common factors of daily returns: the leading singular vectors of the instruments-by-days matrix.

The matrix stays distributed. Only matrices with one row per day are collected to the driver, so their size is
bounded by the number of days.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    inline,
    posexplode,
    unix_date,
)

from marketbars.operators.vectors import return_vectors, to_matrix
from marketbars.schemas import INSTRUMENT

# Extra basis vectors beyond the requested factors. More oversampling means fewer passes to converge.
_OVERSAMPLING = 61
_TOLERANCE = 1e-6


class Factors(NamedTuple):
    """Each factor's `weight` per day, and each instrument's `loading` per factor."""

    weights: DataFrame
    loadings: DataFrame


def fit_return_factors(
    returns: DataFrame, *, count: int = 3, max_passes: int = 100
) -> Factors:
    """Fit the top `count` orthonormal factors of the daily returns, in descending order of singular value.

    Raises ArithmeticError if they have not converged after `max_passes` passes over the data.
    """
    vectors = return_vectors(returns)
    calendar = np.array(
        sorted(day for (day,) in vectors.select(explode("days")).distinct().collect())
    )
    factors = (
        _top_eigenvectors(vectors, calendar, count, max_passes)
        if len(calendar)
        else np.empty((0, 0))
    )
    table = pa.table(
        {
            "factor": np.repeat(
                np.arange(1, len(factors) + 1, dtype=np.int32), len(calendar)
            ),
            "day": pa.array(np.tile(calendar, len(factors)).astype(np.int32)).cast(
                pa.date32()
            ),
            "weight": factors.ravel(),
        }
    )
    weights = returns.sparkSession.createDataFrame(table)
    loadings = (
        vectors.select(*INSTRUMENT, inline(arrays_zip("days", "moves")))
        .join(weights, col("days") == unix_date("day"))
        .groupBy(*INSTRUMENT, "factor")
        .agg(F.sum(col("moves") * col("weight")).alias("loading"))
    )
    return Factors(weights, loadings)


def _top_eigenvectors(
    vectors: DataFrame, calendar: np.ndarray, count: int, max_passes: int
) -> np.ndarray:
    """Compute the top `count` eigenvectors of the Gram matrix by subspace iteration (Halko et al., 2011)."""
    product = np.random.default_rng(0).normal(
        size=(len(calendar), count + _OVERSAMPLING)
    )
    explained = -np.inf
    for _ in range(max_passes):
        basis = np.linalg.qr(product).Q
        product = _multiply_gram(vectors, calendar, basis)
        eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
        prev_explained = explained
        explained = eigenvalues[-count:].sum()
        if explained - prev_explained <= _TOLERANCE * explained:
            eigenvectors = (basis @ rotation[:, ::-1][:, :count]).T
            dominant_entries = eigenvectors[
                np.arange(len(eigenvectors)), np.abs(eigenvectors).argmax(axis=1)
            ]
            return eigenvectors * np.sign(dominant_entries)[:, None]
    raise ArithmeticError(f"the factors have not settled after {max_passes} passes")


def _multiply_gram(
    vectors: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A' A basis` for the returns matrix `A` by summing the per-partition products by day."""
    broadcast_basis = vectors.sparkSession.sparkContext.broadcast(basis)
    partials = vectors.select("days", "moves").mapInArrow(
        partial(_partial_gram_product, calendar, broadcast_basis),
        "place bigint, cells array<double>",
    )
    entries = (
        partials.select("place", posexplode("cells"))
        .groupBy("place", "pos")
        .sum("col")
        .toArrow()
    )
    broadcast_basis.destroy()
    product = np.zeros(basis.shape)
    product[np.asarray(entries[0]), np.asarray(entries[1])] = entries[2]
    return product


def _partial_gram_product(
    calendar: np.ndarray, basis: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matrices = (to_matrix(batch["days"], batch["moves"], calendar) for batch in batches)
    product = sum(matrix.T @ (matrix @ basis.value) for matrix in matrices)
    if isinstance(product, np.ndarray):
        yield pa.record_batch(
            {"place": np.arange(len(product)), "cells": list(product)}
        )
