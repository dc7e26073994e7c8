"""Mine hard negatives for contrastive training with the threshold algorithm of Fagin, Lotem and Naor (JCSS 2003).

Each block of candidates is indexed as one sorted list per dimension. An anchor scans each list in the direction given
by the sign of its component, and computes the full score of every row it sees. The values at the current depth give an
upper bound on the score of any unseen row. Once that threshold is strictly below the k-th score in every requested
score window, no unseen row can qualify, even as a tie.

Anchors that query the same block advance in lockstep and share accesses: a list is read once for all anchors that use
it, and a row is fetched once and scored for all active anchors. Each anchor has its own stopping threshold.

Blocks are searched in parallel and their results merged. Early termination helps when a few dimensions dominate an
anchor. When many have similar weights, nearly every row is accessed and the search degrades to a blockwise full scan.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, expr, monotonically_increasing_id

from marketbars.llm.tables import save, with_row_numbers
from marketbars.llm.vectors import (
    MAX_QUERIES_PER_BLOCK,
    TopKAccumulator,
    Space,
    quantize,
    row_slices,
    visit_blocks,
    geometric_ranges,
)
from marketbars.operators.ordered import top_n_per_key

# Larger than any score between vectors that `quantize` accepts.
_SCORE_SENTINEL = 2**62
_UNBOUNDED_SCORE_WINDOW = (
    f"array(struct({-_SCORE_SENTINEL}L AS low, {_SCORE_SENTINEL}L AS high))"
)
_RESULT_COLUMNS = ["visitor", "window", "vec_id", "score"]
_BATCH_ROWS = 512


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    scale: int,
    *,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    max_block_rows: int | None = None,
    max_visitors: int = MAX_QUERIES_PER_BLOCK,
) -> DataFrame:
    """Build training triplets: an anchor, a positive with its `label`, and a similarly close negative with another.

    A row's score is its inner product with the anchor, with each component `x` quantized to `floor(scale * x)`. Rows
    are ranked by descending score, then ascending id. An anchor's positives are the top `positives` rows with the same
    label and a different id. Each is paired with the top `negatives` rows of other labels whose score is within the
    inclusive `percent` range of its own, so a positive with a score below zero gets no negatives.

    Returns `anchor_id`, `positive_id`, 1-based `rank`, `negative_id`, `positive_score` and `negative_score`. Rows with
    a null label are ignored, and duplicate anchors each produce results; see `vectors` for other edge cases.
    """
    if min(positives, negatives) < 1 or not 0 <= percent[0] < percent[1] <= 400:
        raise ValueError(
            "at least one positive and one negative are needed, and rising percentages from 0 to 400"
        )
    labelled = embeddings.filter("label IS NOT NULL").select(
        "vec_id", "embedding", "label", is_anchor.alias("anchor")
    )
    vectors = quantize(labelled, scale, "label", "anchor")
    numbered = save(vectors.rows.withColumn("row", monotonically_increasing_id()))
    # Sort by label to colocate positives in few blocks. A skewed label simply spans more blocks.
    ordered = with_row_numbers(numbered, "row", "label", "row")
    block_rows = vectors.block_rows(max_block_rows)
    candidates = ordered.selectExpr(
        f"row div {block_rows} AS block", "vec_id", "label", "vector"
    )
    anchors = ordered.filter("anchor").selectExpr(
        "row AS visitor", "vec_id", "label", "vector"
    )

    def find_top_k(k: int, queries: DataFrame, same_label: bool) -> DataFrame:
        block_factory = partial(_Block, space=vectors.space, k=k, same_label=same_label)
        schema = ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS)
        group_columns = ["label"] * same_label
        block_results = visit_blocks(
            candidates,
            queries,
            block_factory,
            schema,
            within=group_columns,
            max_visitors=max_visitors,
        )
        return top_n_per_key(
            block_results, ["visitor", "window"], [desc("score"), "vec_id"], k
        )

    label_block_ranges = candidates.groupBy("label").agg(
        F.min("block").alias("first"), F.max("block").alias("last")
    )
    positive_queries = anchors.join(label_block_ranges, "label").selectExpr(
        *anchors.columns,
        f"{_UNBOUNDED_SCORE_WINDOW} AS windows",
        "explode(sequence(first, last)) AS block",
    )
    decimal_score = "cast(score AS decimal(25))"
    score_window = expr(
        f"struct(({decimal_score} * {percent[0]:d} + 99) div 100 AS low, {decimal_score} * {percent[1]:d} div 100 AS high, "
        "vec_id AS positive_id, score AS positive_score)"
    )
    top_positives = find_top_k(positives, positive_queries, same_label=True).filter(
        "score >= 0"
    )
    anchor_windows = save(
        anchors.join(
            top_positives.groupBy("visitor").agg(
                collect_list(score_window).alias("windows")
            ),
            "visitor",
        )
    )

    negative_queries = anchor_windows.withColumn(
        "block",
        expr(f"explode(sequence(0L, {max(vectors.count - 1, 0) // block_rows}))"),
    )
    pairs = anchor_windows.selectExpr(
        "visitor", "vec_id AS anchor_id", "posexplode(windows) AS (window, pair)"
    )
    triplets = find_top_k(negatives, negative_queries, same_label=False).join(
        pairs, ["visitor", "window"]
    )
    return triplets.selectExpr(
        "anchor_id",
        "pair.positive_id",
        "rank",
        "vec_id AS negative_id",
        "pair.positive_score",
        "score negative_score",
    )


class SortedLists:
    """A vector index that stores row indices in descending and ascending order of each dimension.

    `rows_scored` counts random accesses across all searches, once per participating anchor.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._ids = ids
        self._vectors = vectors
        self._lists = np.concatenate([ascending[:, ::-1], ascending])
        self._by_id = np.argsort(ids)
        self.rows_scored = 0

    def search(
        self,
        anchors: np.ndarray,
        windows: np.ndarray,
        k: int,
        is_eligible: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Return the top `k` rows per anchor and score window as four arrays: anchor, window, id and score.

        `windows[anchor, window]` holds the inclusive lower and upper score bounds. `is_eligible` takes parallel arrays
        of anchor and row indices and returns a mask of the eligible pairs.
        """
        low, high = windows[..., 0], windows[..., 1]
        top_k = TopKAccumulator(
            k, low.ravel() - 1, np.full(low.size, np.iinfo(np.int64).min)
        )
        cutoff_score = top_k.bar_score.reshape(low.shape)
        cutoff_id = top_k.bar_id.reshape(low.shape)
        weights = np.concatenate(
            [np.maximum(anchors, 0), np.minimum(anchors, 0)], axis=1
        ).astype(np.int64)
        uses_list = weights != 0
        # An all-zero anchor has no weight on any list and ties with every row, so it scans one list in full.
        uses_list[~uses_list.any(axis=1), 0] = True

        def score_batch(active: np.ndarray, rows: np.ndarray) -> None:
            ids = self._ids[rows]
            scores = anchors[active] @ self._vectors[rows].T
            self.rows_scored += scores.size
            # Ties qualify only below the cutoff id, so a large run of duplicates is pruned after its first rows.
            min_score = cutoff_score + (ids.min() >= cutoff_id)
            hits = np.flatnonzero(
                scores >= min_score.min(axis=1)[active, None].astype(scores.dtype)
            )
            anchor = active[hits // len(rows)]
            row = hits % len(rows)
            hit_scores = scores.ravel()[hits, None].astype(np.int64)
            qualifies = (
                (hit_scores >= min_score[anchor])
                & (hit_scores <= high[anchor])
                & is_eligible(anchor, rows[row])[:, None]
            )
            hit, window = np.nonzero(qualifies)
            top_k.offer(
                anchor[hit] * low.shape[1] + window, ids[row[hit]], hit_scores[hit, 0]
            )
            if len(hit) > k * low.size:
                top_k.settle()

        active, unseen = np.arange(len(anchors)), np.ones(len(self._ids), bool)
        for start, depth in geometric_ranges(len(unseen), factor=2):
            rows = self._meet(
                self._lists[uses_list[active].any(axis=0), start:depth], unseen
            )
            for batch_start in range(0, len(rows), _BATCH_ROWS):
                score_batch(active, rows[batch_start : batch_start + _BATCH_ROWS])
            top_k.settle()
            required_score = np.maximum(cutoff_score, low).min(axis=1)
            active = active[
                self._thresholds(weights[active], depth) >= required_score[active]
            ]
            if not len(active) or not unseen.any():
                break
        window, *result_columns = top_k.settle()
        return np.stack([*np.divmod(window, low.shape[1]), *result_columns])

    def _meet(self, accessed: np.ndarray, unseen: np.ndarray) -> np.ndarray:
        """Clear the accessed rows in `unseen` in place, and return the newly seen rows sorted by id."""
        previously_unseen = unseen.copy()
        unseen[accessed] = False
        return self._by_id[(previously_unseen != unseen)[self._by_id]]

    def _thresholds(self, weights: np.ndarray, depth: int) -> np.ndarray:
        """Compute each anchor's upper bound on unseen scores from its per-list weights and the values at `depth`."""
        dims = np.arange(len(self._lists)) % self._vectors.shape[1]
        frontier = self._vectors[self._lists[:, depth - 1], dims].astype(np.int64)
        # The frontier's norm can exceed that of any real vector, so use float64 to guard against int64 overflow.
        return np.where(
            weights @ frontier.astype(np.float64) < _SCORE_SENTINEL,
            weights @ frontier,
            _SCORE_SENTINEL,
        )


class _Block:
    """A task-local block of candidates, searched for positives (same label, other id) or negatives (other labels)."""

    def __init__(
        self, candidates: pa.RecordBatch, space: Space, k: int, same_label: bool
    ) -> None:
        self._lists = SortedLists(
            candidates["vec_id"].to_numpy(), space.matrix(candidates["vector"])
        )
        self._space, self._k = space, k
        # Positives are searched within a single label, so only the id has to differ.
        self._differing = "vec_id" if same_label else "label"
        self._values = candidates[self._differing].dictionary_encode()

    def __call__(self, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        codes = self._values.indices.to_numpy()
        anchor_codes = (
            pc.index_in(anchors[self._differing], self._values.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        query_ids = anchors["visitor"].to_numpy()
        vectors = self._space.matrix(anchors["vector"])
        windows = _pad_windows(anchors["windows"])
        for batch_slice in row_slices(
            len(anchors),
            max(_BATCH_ROWS, self._k) * windows.shape[1] + 4 * self._space.dims,
        ):
            batch_codes = anchor_codes[batch_slice]
            anchor, *result_columns = self._lists.search(
                vectors[batch_slice],
                windows[batch_slice],
                self._k,
                lambda anchor, row: codes[row] != batch_codes[anchor],
            )
            yield pa.record_batch(
                [query_ids[batch_slice][anchor], *result_columns], names=_RESULT_COLUMNS
            )


def _pad_windows(windows: pa.ListArray) -> np.ndarray:
    """Return each anchor's `low` and `high` window bounds as a dense array, padded with unreachable sentinel scores."""
    counts = pc.list_value_length(windows).to_numpy()
    flat = windows.flatten()
    padded = np.full((len(windows), counts.max(), 2), _SCORE_SENTINEL)
    padded[np.arange(counts.max()) < counts[:, None]] = np.stack(
        [flat.field("low"), flat.field("high")], axis=1
    )
    return padded
