"""Filter documents on simple text metrics, with thresholds that adapt to each language and source.

Typical values vary: German has long words, and source code has many symbols. Thresholds are therefore fitted to the
corpus. Each metric's distribution is stored in a DDSketch (Masson et al., 2019): counts in buckets of equal relative
width. A sketch is a small table that can be merged across tasks, sources, or corpus batches by summing counts, and
its quantiles do not depend on the merge order.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    count,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    log,
    map_from_entries,
    max_by,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from marketbars.llm.tables import save
from marketbars.llm.texts import annotate
from marketbars.llm.words import WHITESPACE_TABLE, WordSpans, mix64

SKETCH_ACCURACY = 0.01
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GROUPING = ("lang", "source")

_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]
_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_GROUP = "_marketbars_group"
_LIMITS = "_marketbars_limits"


class Rule(NamedTuple):
    """An outlier check on the ratio of two counts, with an upper bound and, if `two_sided`, a lower bound.

    `least_spread` is a floor on the interquartile range, so that a metric which is nearly always zero does not reject
    a document for a single symbol.
    """

    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


RULES = {
    "word_length": Rule("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Rule("n_symbols", "n_words", 0.03),
    "repeated_lines": Rule("n_dup_lines", "n_lines", 0.1),
    "repeated_words": Rule("n_repeat_words", "n_words", 0.1),
}


def add_text_stats(docs: DataFrame) -> DataFrame:
    """Add text statistics columns, splitting words on ASCII whitespace. All are 0 for a null or blank text.

    The columns are `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`), `n_lines`
    (non-blank lines), `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words` (words in a repeated trigram).
    """
    return annotate(
        docs,
        _compute_text_stats,
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    )


def build_sketch(stats_df: DataFrame, by: Sequence[str] = GROUPING) -> DataFrame:
    """Count documents (`n`) per `group`, `rule` and bucket `level`, which is within 1% of the actual metric value.

    Every document with at least one word is counted. With map-side aggregation, a large source shuffles no more than
    a small one.
    """
    gamma = (1 + SKETCH_ACCURACY) / (1 - SKETCH_ACCURACY)
    bucket = ceil(log("value") / math.log(gamma))
    level = when(
        col("value") > 0, 2 * F.pow(lit(gamma), bucket) / (gamma + 1)
    ).otherwise(0.0)
    metrics = stats_df.select(
        _group_key(by).alias("group"),
        *(rule.value.alias(name) for name, rule in RULES.items()),
    )
    return (
        metrics.unpivot("group", list(RULES), "rule", "value")
        .filter("value IS NOT NULL")
        .groupBy("group", "rule", level.alias("level"))
        .agg(count("*").alias("n"))
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches by summing their bucket counts."""
    return (
        reduce(DataFrame.unionByName, sketches)
        .groupBy("group", "rule", "level")
        .agg(F.sum("n").alias("n"))
    )


def fit_limits(
    sketches: DataFrame, *, reach: float = 3.0, min_docs: int = 100
) -> DataFrame:
    """Compute a `limits` map per `group`, from rule to `low` and `high` bounds `reach` IQRs beyond the quartiles.

    Unlike percentile cutoffs, these Tukey fences reject nothing in a clean group and are robust to up to 25% outliers.
    A group with fewer than `min_docs` documents falls back to the merged sketches of its language, or of the corpus.
    """
    sketches = save(sketches)
    scopes = explode(
        expr("transform(sequence(0, size(group)), depth -> slice(group, 1, depth))")
    )
    rule_window = Window.partitionBy("group", "rule")
    cumulative_fraction = F.sum("n").over(rule_window.orderBy("level")) / F.sum(
        "n"
    ).over(rule_window)
    min_iqr = create_map(
        *(
            lit(part)
            for name, rule in RULES.items()
            for part in (name, rule.least_spread)
        )
    )
    margin = reach * greatest(col("q3") - col("q1"), min_iqr[col("rule")])
    bounds = struct(
        (col("q1") - margin).alias("low"), (col("q3") + margin).alias("high")
    )
    scope_limits = (
        merge_sketches(sketches.withColumn("group", scopes))
        .withColumn("share", cumulative_fraction)
        .groupBy(col("group").alias("scope"), "rule")
        .agg(
            F.sum("n").alias("docs"),
            F.min(when(col("share") >= 0.25, col("level"))).alias("q1"),
            F.min(when(col("share") >= 0.75, col("level"))).alias("q3"),
        )
        .filter((col("docs") >= min_docs) | (size("scope") == 0))
        .groupBy("scope")
        .agg(map_from_entries(collect_list(struct("rule", bounds))).alias("limits"))
    )
    candidates = (
        sketches.select("group")
        .distinct()
        .withColumn("scope", scopes)
        .join(scope_limits, "scope")
    )
    return save(
        candidates.groupBy("group").agg(max_by("limits", size("scope")).alias("limits"))
    )


def apply_limits(
    stats_df: DataFrame, limits: DataFrame, by: Sequence[str] = GROUPING
) -> DataFrame:
    """Join document statistics to their group's limits, and add `base_failed`, `failed_rules` and `kept`.

    In any group, a document fails the base check if it has fewer than 50 words or more than half of them are in
    repeated trigrams. Groups missing from `limits` get only that check. Spark broadcasts the limits if their saved
    size allows it, and otherwise may split a large group's skewed join partition.
    """

    def flag_violation(name: str, rule: Rule) -> Column:
        bounds = try_element_at(col(_LIMITS), lit(name))
        too_low = lit(rule.two_sided) & (rule.value < bounds["low"])
        return when(too_low | (rule.value > bounds["high"]), name)

    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    failed_rules = array_compact(
        array(*(flag_violation(name, rule) for name, rule in RULES.items()))
    )
    return (
        stats_df.withColumn(_GROUP, _group_key(by))
        .join(limits.select("group", "limits").toDF(_GROUP, _LIMITS), _GROUP, "left")
        .withColumns({"base_failed": base_failed, "failed_rules": failed_rules})
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop(_GROUP, _LIMITS)
    )


def judge_documents(docs: DataFrame, by: Sequence[str] = GROUPING, **fit) -> DataFrame:
    """Return one row per document with `doc_id`, the `by` columns, text statistics and rule results. Reads texts once.

    A null language or source forms its own group. Null and blank texts fail the base check. Duplicate rows each count
    in the sketches and get the same result, and limits are inclusive. Empty input gives empty output. All other input
    columns are dropped. Extra keyword arguments are passed to `fit_limits`.
    """
    stats_df = save(add_text_stats(docs.select("doc_id", *by, "text")).drop("text"))
    return apply_limits(stats_df, fit_limits(build_sketch(stats_df, by), **fit), by)


def filter_documents(docs: DataFrame, by: Sequence[str] = GROUPING, **fit) -> DataFrame:
    """Return the documents that pass `judge_documents`, with their columns unchanged.

    Text statistics are computed twice, which avoids shuffling the texts as long as the limits can be broadcast.
    """
    stats_df = add_text_stats(
        docs.select(struct("*").alias("document"), *by, "text")
    ).drop("text")
    limits = fit_limits(build_sketch(stats_df, by), **fit)
    return apply_limits(stats_df, limits, by).filter("kept").select("document.*")


def _group_key(by: Sequence[str]) -> Column:
    """Build a null-safe join key: arrays with nulls in the same positions compare equal in joins."""
    return array(*(col(name).cast("string") for name in by)).cast("array<string>")


def _compute_text_stats(texts: list[bytes]) -> dict:
    words = WordSpans(texts, WHITESPACE_TABLE)
    is_repeated = np.zeros(len(words.owner), bool)
    for length, starts, hashes in words.ngrams(words.hashes(), [3]):
        keys = hashes + mix64(words.owner[starts].view(np.uint64))
        order = np.argsort(keys)
        duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
        is_repeated[
            starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])], None]
            + np.arange(length)
        ] = True
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": words.counts,
        "word_chars": [len(text.translate(None, _UNCOUNTED_BYTES)) for text in texts],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": np.bincount(words.owner[is_repeated], minlength=len(texts)),
    }
