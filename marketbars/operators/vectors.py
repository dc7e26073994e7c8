"""Build sparse vectors of daily returns per instrument and convert them to dense matrices within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, size, struct, unix_date

from marketbars.operators.daily import MIN_RETURNS
from marketbars.schemas import INSTRUMENT
from marketbars.session import checkpoint


def return_vectors(returns: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Build one row per instrument with enough returns: epoch `days`, log returns (`moves`) and any `agg_exprs`.

    Array sizes are bounded by the number of days. The result is checkpointed, as every caller reads it more than once.
    """
    pairs = collect_list(struct(unix_date("day").alias("day"), "log_return")).alias(
        "pairs"
    )
    vectors = (
        returns.groupBy(*INSTRUMENT)
        .agg(pairs, *agg_exprs)
        .filter(size("pairs") >= MIN_RETURNS)
    )
    unzipped = vectors.withColumns(
        {"days": col("pairs.day"), "moves": col("pairs.log_return")}
    )
    return checkpoint(unzipped.drop("pairs"))


def build_calendar(days: pa.Array) -> np.ndarray:
    """Return the sorted distinct days across the given vectors."""
    return np.unique(pc.list_flatten(days))


def to_matrix(
    days: pa.Array, returns: pa.Array | None, calendar: np.ndarray
) -> np.ndarray:
    """Convert sparse vectors to zero-filled dense rows over `calendar`, or to a 0/1 mask if `returns` is None."""
    matrix = np.zeros((len(days), len(calendar)))
    rows = np.repeat(np.arange(len(days)), pc.list_value_length(days))
    matrix[rows, np.searchsorted(calendar, pc.list_flatten(days))] = (
        1 if returns is None else pc.list_flatten(returns)
    )
    return matrix


def to_normalized_matrix(
    days: pa.Array, returns: pa.Array, calendar: np.ndarray
) -> np.ndarray:
    """Return the `to_matrix` result with L2-normalized rows. The vectors must be non-zero."""
    matrix = to_matrix(days, returns, calendar)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
