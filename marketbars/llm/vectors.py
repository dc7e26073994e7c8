"""Integer quantization of embeddings for exact arithmetic, and streaming of queries against blocks of vectors.

The vector operators take a DataFrame with an integer `vec_id` and an array `embedding`. For all of them:

- a row is skipped if its id or its vector is null, or if a component is null, NaN or infinite;
- duplicate rows are counted separately;
- shorter or empty vectors are treated as zero-padded;
- other columns are ignored regardless of their names, and an empty input gives an empty result;
- norms so large that a squared distance could overflow 64 bits raise ValueError instead of giving a wrong result.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, struct, transform

from marketbars.llm.tables import save

# Maximum number of elements per matrix in a task: 32 MB as doubles.
MAX_CELLS = 1 << 22
# A block with more queries than this is replicated, and its queries are split across the replicas.
MAX_QUERIES_PER_BLOCK = 100_000

_MAX_TASKS = 100_000

# Takes the rows of a block and returns a function that processes a batch of queries against it.
BatchProcessorFactory = Callable[
    [pa.RecordBatch], Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
]


@dataclass(frozen=True)
class Space:
    """The dimensionality of a job's vectors and an upper bound on their Euclidean norm."""

    dims: int
    length: float

    def __or__(self, other: "Space") -> "Space":
        return Space(max(self.dims, other.dims), max(self.length, other.length))

    @property
    def exact_type(self) -> type:
        """The fastest NumPy dtype that represents every partial sum of an inner product exactly."""
        return (
            np.float32
            if self.length**2 < 2**24
            else np.float64 if self.length**2 < 2**53 else np.int64
        )

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert an Arrow array of integer vectors to a zero-padded `exact_type` matrix with one row per vector."""
        components = vectors.flatten().to_numpy().astype(self.exact_type)
        if len(components) == len(vectors) * self.dims:
            return components.reshape(-1, self.dims)
        padded = np.zeros((len(vectors), self.dims), self.exact_type)
        padded[
            np.arange(self.dims) < pc.list_value_length(vectors).to_numpy()[:, None]
        ] = components
        return padded


@dataclass(frozen=True)
class IntegerVectors:
    """`count` rows with `vec_id` and `vector`, an array of the narrowest integer type that holds all components."""

    rows: DataFrame
    count: int
    space: Space

    def block_rows(self, max_rows: int | None = None) -> int:
        """Return a block size, in rows, that uses every core and fits in a task's memory."""
        rows_per_core = math.ceil(
            self.count / self.rows.sparkSession.sparkContext.defaultParallelism
        )
        return max(
            1,
            min(rows_per_core, MAX_CELLS // self.space.dims, max_rows or rows_per_core),
        )


class TopKAccumulator:
    """Tracks each query's top `k` results and the threshold (`bar_score`, `bar_id`) a new candidate must beat."""

    def __init__(self, k: int, bar_score: np.ndarray, bar_id: np.ndarray) -> None:
        self.bar_score, self.bar_id = bar_score, bar_id
        self._k = k
        self._parts = [np.empty((3, 0), np.int64)]
        self._waiting = 0

    def offer(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        """Buffer the candidates that beat their query's threshold. Thresholds are only updated by `settle`."""
        is_better = ranks_before(
            score, vec_id, self.bar_score[query], self.bar_id[query]
        )
        self._parts.append(
            np.stack([query[is_better], vec_id[is_better], score[is_better]])
        )
        self._waiting += self._parts[-1].size
        if self._waiting > MAX_CELLS:
            self.settle()

    def settle(self) -> np.ndarray:
        """Prune to the top `k` per query and update the thresholds. Return the remaining queries, ids and scores."""
        query, vec_id, score = candidates = np.concatenate(self._parts, axis=1)
        query, vec_id, score = candidates = candidates[
            :, _argsort_by_keys(query, -score, vec_id)
        ]
        rank = np.arange(1, len(query) + 1) - np.searchsorted(query, query)
        is_kth = rank == self._k
        self.bar_score[query[is_kth]], self.bar_id[query[is_kth]] = (
            score[is_kth],
            vec_id[is_kth],
        )
        self._parts, self._waiting = [candidates[:, rank <= self._k]], 0
        return self._parts[0]


def ranks_before(
    score: np.ndarray, vec_id: np.ndarray, bar_score: np.ndarray, bar_id: np.ndarray
) -> np.ndarray:
    """Return whether each candidate outranks the threshold, its query's current k-th result. Lower ids win ties.

    Given an upper bound on the score and a minimum id, this lets a query skip large groups of duplicates that can
    at best tie with its threshold.
    """
    return (score > bar_score) | ((score == bar_score) & (vec_id < bar_id))


def quantize(
    embeddings: DataFrame, scale: int, *passthrough_cols: str
) -> IntegerVectors:
    """Quantize each component `x` of the valid rows to `floor(scale * x)`, keeping `passthrough_cols`."""
    valid_rows = embeddings.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    count, dims, max_squared_norm, max_abs = valid_rows.selectExpr(
        "count(*)",
        "greatest(max(size(embedding)), 1)",
        "coalesce(max(aggregate(embedding, 0D, (total, x) -> total + double(x) * x)), 0)",
        "greatest(max(array_max(embedding)), -min(array_min(embedding)), 0D)",
    ).first()
    # The margin covers two rounding steps: one for each vector and one for a mean of vectors.
    norm_bound = math.sqrt(max_squared_norm) * scale + 2 * math.sqrt(dims)
    if norm_bound >= 2**30:
        raise ValueError(
            f"at scale {scale} a vector has length {norm_bound:.3g}, too long for exact 64-bit results"
        )
    element_type = (
        "tinyint"
        if max_abs * scale < 2**7
        else "smallint" if max_abs * scale < 2**15 else "int"
    )
    vector = transform(
        "embedding", lambda x: floor(x.cast("double") * scale).cast(element_type)
    )
    rows = valid_rows.select(
        col("vec_id").cast("bigint"), vector.alias("vector"), *passthrough_cols
    )
    return IntegerVectors(rows, count, Space(dims, norm_bound))


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the exact squared norm of each row of a matrix from `Space.matrix`."""
    return np.einsum("ij,ij->i", matrix, matrix).astype(np.int64)


def row_slices(num_rows: int, width: int) -> Iterator[slice]:
    """Split rows into slices so that a matrix with `width` columns has at most `MAX_CELLS` elements per slice."""
    step = max(1, MAX_CELLS // width)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def geometric_ranges(
    total: int, factor: int, first_end: int = 1
) -> Iterator[tuple[int, int]]:
    """Split `range(total)` into half-open ranges whose upper bounds grow geometrically by `factor`."""
    start, end = 0, first_end
    while start < total:
        yield start, min(end, total)
        start, end = end, end * factor


def visit_blocks(
    corpus: DataFrame,
    queries: DataFrame,
    processor_factory: BatchProcessorFactory,
    schema: str,
    *,
    within: Sequence[str] = (),
    max_visitors: int = MAX_QUERIES_PER_BLOCK,
) -> DataFrame:
    """Process each query against the corpus rows that match it on the integer `block` and any `within` columns.

    A task loads one block at a time and streams its queries, so no pairs are materialized and memory does not depend
    on the query count. Queries need a numeric `visitor` column, and must only target blocks that have corpus rows.
    """
    keys = ["block", *within]
    replica_counts = save(
        queries.groupBy(*keys).agg(ceil(F.count("*") / max_visitors).alias("copies"))
    )
    num_replicas = (
        replica_counts.groupBy("block")
        .agg(F.max("copies").alias("copies"))
        .agg(F.sum("copies"))
        .first()[0]
    )
    num_partitions = min(num_replicas or 1, _MAX_TASKS)

    def assign_replicas(df: DataFrame, replica_expr: str, role: str) -> DataFrame:
        payload = struct(*(column for column in df.columns if column != "block"))
        return df.join(replica_counts, keys).select(
            *keys, expr(replica_expr).alias("copy"), payload.alias(role)
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for role, chunks in groupby(_split_batches_by_role(batches), key=itemgetter(0)):
            if role == "resident":
                process_batch = processor_factory(
                    pa.concat_batches([rows for _, rows in chunks])
                )
            else:
                for _, rows in chunks:
                    yield from process_batch(rows)

    return (
        assign_replicas(corpus, "explode(sequence(0, copies - 1))", "resident")
        .unionByName(
            assign_replicas(queries, "pmod(xxhash64(visitor), copies)", "guest"),
            allowMissingColumns=True,
        )
        .repartitionById(
            num_partitions, expr(f"int(pmod(block + hash(copy), {num_partitions}))")
        )
        .sortWithinPartitions(*keys, "copy", col("resident").isNull())
        .select("resident", "guest")
        .mapInArrow(process_partition, schema)
    )


def _argsort_by_keys(*keys: np.ndarray) -> np.ndarray:
    """Argsort rows by integer keys, packing them into one integer when they fit because that sorts much faster."""
    key_ranges = [int(key.max()) - int(key.min()) + 1 for key in keys if len(key)]
    if not key_ranges or math.prod(key_ranges) >= 2**63:
        return np.lexsort(keys[::-1])
    return np.argsort(
        np.ravel_multi_index([key - key.min() for key in keys], key_ranges)
    )


def _split_batches_by_role(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches into runs of corpus (`resident`) or query (`guest`) rows, and yield each with its role."""
    for batch in filter(len, batches):
        is_query = batch["resident"].is_null().to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(is_query)) + 1).tolist(), len(batch)]
        ):
            role = "guest" if is_query[start] else "resident"
            yield role, pa.RecordBatch.from_struct_array(batch[role][start:end])
