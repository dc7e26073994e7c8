"""Score document quality with a Naive Bayes support vector machine (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams from two feature families. Word unigrams and bigrams capture
content. Word shape n-grams (a word's character classes, and whether it repeats the previous word) capture style, in
any language and for out-of-vocabulary words. Each family is L2-normalised so that long texts do not outweigh short
ones, and each binary feature is multiplied by its log-count ratio between the classes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from marketbars.llm.texts import annotate
from marketbars.llm.words import WHITESPACE_TABLE, WordSpans, mix64

WORD_BITS, SHAPE_BITS = 20, 16
N_FEATURES = (1 << WORD_BITS) + (1 << SHAPE_BITS)

_MODEL_SCHEMA = "weights binary, bias double"


def _build_char_class_masks() -> np.ndarray:
    """Map each byte to a character class bit: lowercase, uppercase, digit, other scripts, or one per ASCII symbol."""
    char_classes = [
        (
            "other"
            if code > 0x7E or code < 0x20
            else "a" if char.islower() else "A" if char.isupper() else char
        )
        for code, char in enumerate(
            map(chr, bytes.maketrans(b"123456789", b"000000000"))
        )
    ]
    bits = {
        char_class: 2 << index
        for index, char_class in enumerate(dict.fromkeys(char_classes))
    } | {" ": 0}
    return np.array([bits[char_class] for char_class in char_classes], np.uint64)


_CHAR_CLASS_MASKS = _build_char_class_masks()


@dataclass(frozen=True)
class QualityModel:
    """A linear model of the log odds of high quality. Log-count ratios and calibration are folded into the weights."""

    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that a document is high quality, using only its full text and no shuffle.

        Null and blank texts are scored on the bias alone, and identical texts get identical scores. Empty input gives
        empty output, and an existing `score` column is overwritten.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        bias = self.bias

        def score_batch(texts: list[bytes]) -> dict:
            text_indices, feature_indices = _extract_binary_features(texts)
            contributions = weights.value[feature_indices] * _l2_scale_factors(
                text_indices, feature_indices
            )
            return {
                "score": _sigmoid(
                    np.bincount(text_indices, contributions, len(texts)) + bias
                )
            }

        return annotate(docs, score_batch, "score double")

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the documents that score at least `min_score`, with their columns unchanged."""
        scored = self.score(docs.select(struct("*").alias("document"), "text"))
        return scored.filter(col("score") >= min_score).select("document.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        spark.createDataFrame(
            [(self.weights.tobytes(), self.bias)], _MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        return cls._from_table(spark.read.parquet(path))

    @classmethod
    def _from_table(cls, model_df: DataFrame) -> Self:
        # Fall back to a zero model, because Spark runs no task on a sample that it knows to be empty.
        ((weights, bias),) = model_df.collect() or [(bytes(4 * N_FEATURES), 0.0)]
        return cls(np.frombuffer(weights, "<f4"), bias)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    cost: float = 1.0,
    max_rows: int = 10_000,
    max_ngrams: int = 20_000_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Training runs in a single task on a seeded sample, capped at `max_rows` labels or `max_ngrams` total n-grams. 80% of
    the sample is used to fit the log-count ratios and the hyperplane, and the rest to calibrate the probabilities.

    Labels with a null id or quality are ignored, and an id with conflicting labels is treated as negative. Examples are
    deduplicated by id, and a null text is treated as empty. Unless both classes are present, all texts get the same
    score: the smoothed fraction of positive examples, or 0.5 if there are no examples.
    """
    labelled = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    keyed = labelled.join(docs.select("doc_id"), "doc_id", "semi").withColumn(
        "draw", xxhash64(lit(seed), "doc_id")
    )
    sample = docs.select("doc_id", "text").join(
        broadcast(keyed.orderBy("draw").limit(max_rows)), "doc_id"
    )

    def extract_feature_lists(texts: list[bytes]) -> dict:
        text_indices, feature_indices = _extract_binary_features(texts)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return {
            "features": pa.ListArray.from_arrays(
                offsets.astype(np.int32), feature_indices.astype(np.int32)
            )
        }

    features_df = annotate(sample, extract_feature_lists, "features array<int>")
    examples = features_df.groupBy("draw", "quality").agg(
        F.max("features").alias("features")
    )
    sorted_examples = examples.repartition(1).sortWithinPartitions("draw", "features")
    fit = partial(_fit, cost=cost, max_ngrams=max_ngrams, seed=seed)
    return QualityModel._from_table(sorted_examples.mapInArrow(fit, _MODEL_SCHEMA))


def log_count_ratios(examples: list[np.ndarray], is_positive: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed relative frequency in positive versus negative examples."""
    counts = np.zeros((2, N_FEATURES))
    for features, label in zip(examples, is_positive):
        counts[int(label), features] += 1
    seen = counts.any(axis=0)
    frequencies = (counts + 1) / np.maximum(
        (counts[:, seen] + 1).sum(axis=1, keepdims=True), 1
    )
    return np.log(frequencies[1] / frequencies[0]) * seen


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    is_positive: np.ndarray,
    cost: float,
    *,
    seed: int = 0,
    tolerance: float = 0.05,
    max_passes: int = 10_000,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the L2-regularised hinge loss over sparse `(features, values)` rows.

    Each step solves for one example's dual variable (Hsieh et al., 2008). Examples that lie well outside the margin
    are skipped until the active set converges (shrinking), and then all are checked again. Raises ArithmeticError if
    the solver has not converged after `max_passes`.
    """
    weights = np.zeros(N_FEATURES)
    bias = 0.0
    duals = [0.0] * len(rows)
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    curvatures = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(seed)
    active = range(len(rows))
    for _ in range(max_passes):
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            features, values = rows[i]
            gradient = signs[i] * (float(weights[features] @ values) + bias) - 1
            dual = min(max(duals[i] - gradient / curvatures[i], 0.0), cost)
            if step := (dual - duals[i]) * signs[i]:
                weights[features] += step * values
                bias, duals[i], max_violation = (
                    bias + step,
                    dual,
                    max(max_violation, abs(gradient)),
                )
            if step or dual:
                next_active.append(i)
        if max_violation < tolerance and len(active) == len(rows):
            return weights, bias
        active = next_active if max_violation >= tolerance else range(len(rows))
    raise ArithmeticError(f"the weights have not settled after {max_passes} passes")


def _fit(
    batches: Iterator[pa.RecordBatch], cost: float, max_ngrams: int, seed: int
) -> Iterator[pa.RecordBatch]:
    examples, labels, total_size = [], [], 0
    for batch in batches:
        for features, label in zip(batch["features"], batch["quality"].to_pylist()):
            if (total_size := total_size + len(features) + 1) <= max_ngrams:
                examples.append(features.values.to_numpy())
                labels.append(label)
    is_positive = np.array(labels, bool)
    weights = np.zeros(N_FEATURES)
    bias = np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))
    if is_positive.any() and not is_positive.all():
        weights, bias = _fit_both_classes(examples, is_positive, cost, seed)
    yield pa.RecordBatch.from_pydict(
        {"weights": [weights.astype("<f4").tobytes()], "bias": [float(bias)]}
    )


def _fit_both_classes(
    examples: list[np.ndarray], is_positive: np.ndarray, cost: float, seed: int
) -> tuple[np.ndarray, float]:
    holdout_mask = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive)) % 5 == 0
    )
    train_idx = np.flatnonzero(~holdout_mask)
    ratios = log_count_ratios([examples[i] for i in train_idx], is_positive[train_idx])
    rows = [
        (
            features,
            (ratios[features] * _l2_scale_factors(0, features)).astype(np.float32),
        )
        for features in examples
    ]
    weights, bias = dual_coordinate_descent(
        [rows[i] for i in train_idx], is_positive[train_idx], cost, seed=seed
    )
    # A class with fewer than five examples has none held out, so fall back to calibrating on the training set.
    calibration_idx = (
        np.flatnonzero(holdout_mask)
        if len(set(is_positive[holdout_mask])) == 2
        else train_idx
    )
    margins = np.array(
        [weights[rows[i][0]] @ rows[i][1] + bias for i in calibration_idx]
    )
    slope, intercept = _calibrate(margins, is_positive[calibration_idx])
    return slope * weights * ratios, slope * bias + intercept


def _calibrate(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit a logistic curve to the margins with smoothed targets (Platt scaling) and return its slope and intercept."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    # A fixed bound on the curvature guarantees that every step improves the fit.
    step = np.linalg.pinv(inputs.T @ inputs / 4) @ inputs.T
    coefficients = np.zeros(2)
    for _ in range(2000):
        coefficients += step @ (targets - _sigmoid(inputs @ coefficients))
    return coefficients


def _extract_binary_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
    words = WordSpans(texts, WHITESPACE_TABLE)
    hashes = words.hashes()
    shapes = np.bitwise_or.reduceat(
        _CHAR_CLASS_MASKS.take(np.frombuffer(words.data, np.uint8)), words.start
    )
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (words.owner[1:] == words.owner[:-1])
    feature_bits = N_FEATURES.bit_length()
    key_prefixes = words.owner << feature_bits
    families = (hashes, (1, 2), WORD_BITS, 0), (
        mix64(mix64(shapes)),
        (1, 2, 3),
        SHAPE_BITS,
        1 << WORD_BITS,
    )
    keys = [np.empty(0, np.int64)]
    for values, lengths, bits, offset in families:
        for _, starts, ngrams in words.ngrams(values, lengths):
            keys.append(
                key_prefixes[starts]
                + offset
                + (ngrams >> np.uint64(64 - bits)).view(np.int64)
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> feature_bits, keys & (1 << feature_bits) - 1


def _l2_scale_factors(
    text_indices: np.ndarray | int, feature_indices: np.ndarray
) -> np.ndarray:
    family_keys = 2 * text_indices + (feature_indices >> WORD_BITS)
    return (np.maximum(np.bincount(family_keys), 1) ** -0.5)[family_keys]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
