"""Tests for the quality classifier and adaptive quality rules. The low-quality texts are synthetic."""

from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from marketbars.llm import quality_rules, queries, queries_sql
from marketbars.llm.defaults import TABLES, train_default_quality_model
from marketbars.llm.quality_classifier import (
    QualityModel,
    dual_coordinate_descent,
    log_count_ratios,
    train_quality_model,
)
from tests.llm.support import assert_matches_sql, collect_by_doc_id, make_corpus, prose
from tests.support import make_df, values


def test_log_count_ratios_use_smoothed_frequencies():
    ratios = log_count_ratios(
        [np.array([0, 1]), np.array([0]), np.array([1])], np.array([True, True, False])
    )
    np.testing.assert_allclose(
        ratios[:3], [np.log((3 / 5) / (1 / 3)), np.log((2 / 5) / (2 / 3)), 0]
    )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3))
    labels = points @ [1, -2, 0] + rng.normal(size=60) > 0.5
    rows = [(np.arange(3), point) for point in points]
    weights, bias = dual_coordinate_descent(
        rows, labels, 0.5, tolerance=1e-6, max_passes=100_000
    )

    def loss(params):
        margins = np.where(labels, 1, -1) * (points @ params[:3] + params[3])
        return params @ params / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    solution = np.append(weights[:3], bias)
    assert all(
        loss(solution) <= loss(solution + step) + 1e-6
        for step in rng.normal(scale=0.01, size=(2000, 4))
    )


def test_coordinate_descent_raises_if_not_converged():
    rows = [(np.arange(1), np.array([value])) for value in (1.0, -1.0)]
    with pytest.raises(ArithmeticError):
        dual_coordinate_descent(rows, np.array([True, False]), 1.0, max_passes=1)


def test_score_logits_are_linear_in_word_and_shape_ngrams(spark, small_dir):
    def extract_ngram_sets(text):
        words = text.split()
        char_classes = (
            {
                "é" if c > "~" else "a" if c.islower() else "A" if c.isupper() else c
                for c in w
            }
            for w in words
        )
        shapes = [
            (frozenset(classes), word == prev_word)
            for classes, word, prev_word in zip(char_classes, words, [None, *words])
        ]
        return [
            {
                (name, *items[i : i + n])
                for n in range(1, max_n + 1)
                for i in range(len(items) - n + 1)
            }
            for name, items, max_n in (("words", words, 2), ("shapes", shapes, 3))
        ]

    rng, words = np.random.default_rng(0), [
        *prose(1).split()[:2],
        f"{prose(0).split()[0]}###",
    ]
    texts = [" ".join(rng.choice(words, rng.integers(1, 12))) for _ in range(3000)]
    rows = [
        {
            ngram: len(ngram_set) ** -0.5
            for ngram_set in extract_ngram_sets(text)
            for ngram in ngram_set
        }
        for text in texts
    ]
    ngrams = list(set().union(*rows))
    features = np.array([[row.get(ngram, 0) for ngram in ngrams] for row in rows])
    model = train_default_quality_model(spark, small_dir)
    scores = np.array(
        collect_by_doc_id(model.score(make_corpus(spark, texts)), "score")
    )
    # The system is overdetermined (far more texts than n-grams), yet one weight per n-gram must fit every score.
    margins = np.log(scores / (1 - scores)) - model.bias
    assert len(set(texts)) > 10 * len(ngrams) and margins.std() > 0.1
    np.testing.assert_allclose(
        features @ np.linalg.lstsq(features, margins)[0], margins, atol=1e-6
    )


def test_classifies_held_out_documents_accurately(spark, data_dir):
    scored = queries.quality_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    rows = np.array(
        values(
            scored.filter("held_out AND score BETWEEN 0 AND 1"), "quality", "predicted"
        )
    )
    assert (
        rows[rows[:, 0] == 1, 1].mean() >= 0.98
        and rows[rows[:, 0] == 0, 1].mean() <= 0.15
    )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, small_dir, tmp_path
):
    baseline = collect_by_doc_id(
        queries.quality_scores(spark, small_dir), "held_out", "score"
    )
    tables = {name: pq.read_table(f"{small_dir}/{name}.parquet") for name in TABLES}
    held_out_mask = [held_out for held_out, _ in baseline[:81]]
    quality = tables["labels"]["quality"]
    flipped = pc.if_else(held_out_mask, pc.subtract(1, quality), quality).cast(
        quality.type
    )
    tables["labels"] = tables["labels"].set_column(1, "quality", flipped)
    tables["documents"] = tables["documents"].drop_columns(["lang", "source"])
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    assert (
        any(held_out_mask)
        and collect_by_doc_id(
            queries.quality_scores(spark, str(tmp_path)), "held_out", "score"
        )
        == baseline
    )


def test_model_round_trips_and_scores_text_without_truncation(
    spark, small_dir, out_dir
):
    model = train_default_quality_model(spark, small_dir)
    long_text = prose(500, 20_000)
    model.save(spark, out_dir)
    texts = [long_text, f"{long_text} {prose(501).replace(' ', '### ')}", None, ""]
    scores = collect_by_doc_id(model.score(make_corpus(spark, texts)), "score")
    assert (
        collect_by_doc_id(
            QualityModel.load(spark, out_dir).score(make_corpus(spark, texts[::-1])),
            "score",
        )
        == scores[::-1]
    )
    assert scores[0] > scores[1] and scores[2] == scores[3]


@pytest.mark.parametrize(
    "labels, score",
    [([], 0.5), ([(0, 1, 0), (1, 1, 0), (2, None, 0), (None, 0, 0)], 0.75)],
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs = make_corpus(spark, ["a", None, "c"])
    model = train_quality_model(docs, make_df(spark, TABLES["labels"], labels))
    assert collect_by_doc_id(model.score(docs), "score") == pytest.approx([score] * 3)


def test_trains_on_two_examples(spark):
    docs = make_corpus(spark, [prose(1), "BUY!! NOW!!"])
    model = train_quality_model(
        docs, make_df(spark, TABLES["labels"], [(0, 1, 0), (1, 0, 0), (1, 1, 0)])
    )
    assert collect_by_doc_id(model.keep_good(docs, 0.5), "doc_id") == [0]


@pytest.mark.parametrize("tables", ["data_dir", "small_dir"])
def test_text_metrics_match_reference_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        queries.quality_verdicts(spark, input_dir), queries_sql.TEXT_STATS, input_dir
    )


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    def make_symbol_heavy_text(seed):
        return prose(seed).replace(" ", "; $", 60)

    baseline_rows = [(prose(n), "en", "web") for n in range(200)] + [
        (make_symbol_heavy_text(n), "sh", "code") for n in range(30)
    ]
    test_groups = [
        ("en", "web"),
        ("sh", "code"),
        ("sh", "rare"),
        ("en", None),
        (None, None),
    ]
    rows = (
        [(make_symbol_heavy_text(0), *group) for group in test_groups]
        + [(prose(0, n_words), "en", "web") for n_words in (49, 50)]
        + baseline_rows
    )
    docs = make_df(
        spark, TABLES["documents"], [(n, *row, 0) for n, row in enumerate(rows)]
    ).coalesce(2)
    verdicts = collect_by_doc_id(
        quality_rules.judge_documents(docs, min_docs=20), "kept", "failed_rules"
    )
    rejected = (False, ["symbols"])
    accepted = (True, [])
    assert verdicts == [
        rejected,
        accepted,
        accepted,
        rejected,
        rejected,
        (False, []),
        *[accepted] * 231,
    ]
    filtered = quality_rules.filter_documents(docs, min_docs=20)
    assert values(filtered) == values(docs.filter("doc_id NOT IN (0, 3, 4, 5)"))


def test_verdicts_match_exact_quartiles_except_near_thresholds(spark, data_dir):
    verdicts = quality_rules.judge_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"), min_docs=20
    )
    docs = [row.asDict() for row in verdicts.filter("n_words > 0").collect()]
    n_compared = 0
    for name, rule in quality_rules.RULES.items():
        groups = defaultdict(list)
        for doc, depth in product(docs, range(3)):
            groups[(doc["lang"], doc["source"])[:depth]].append(
                doc[rule.numerator] / doc[rule.denominator]
            )
        for doc in docs:
            group_values = next(
                ratios
                for depth in (2, 1, 0)
                if len(ratios := groups[(doc["lang"], doc["source"])[:depth]]) >= 20
            )
            q1, q3 = np.quantile(group_values, [0.25, 0.75], method="inverted_cdf")
            value = doc[rule.numerator] / doc[rule.denominator]
            excess = max(value - q3, q1 - value if rule.two_sided else 0) - 3 * max(
                q3 - q1, rule.least_spread
            )
            if abs(excess) > 7 * q3 * quality_rules.SKETCH_ACCURACY + 1e-9:
                n_compared += 1
                assert (name in doc["failed_rules"]) == (excess > 0)
    assert n_compared > 0.99 * 4 * len(docs) and any(
        doc["failed_rules"] for doc in docs
    )
    assert all(
        doc["kept"] == (not doc["base_failed"] and not doc["failed_rules"])
        for doc in docs
    )


def test_sketches_merge_exactly_and_preserve_accuracy(spark):
    metric_exprs = (
        "1000 AS n_words",
        "id * id AS word_chars",
        "id % 7 AS n_symbols",
        "0 AS n_dup_lines",
        "1 AS n_lines",
    )
    metrics = spark.range(1, 1001).selectExpr(
        "id", "'en' AS lang", "'web' AS source", "0 AS n_repeat_words", *metric_exprs
    )
    partial_sketches = (
        quality_rules.build_sketch(metrics.filter(f"id % 3 = {part}"))
        for part in range(3)
    )
    merged = quality_rules.merge_sketches(*partial_sketches)
    assert values(merged) == values(quality_rules.build_sketch(metrics))
    (limits,) = (
        quality_rules.fit_limits(merged, reach=0).select("limits.word_length").first()
    )
    assert tuple(limits) == pytest.approx(
        (250**2 / 1000, 750**2 / 1000), rel=quality_rules.SKETCH_ACCURACY
    )


def test_training_deduplicates_examples_by_doc_id(spark, small_dir):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    duplicates = (
        docs.filter("doc_id = 4")
        .withColumn("copy", expr("explode(sequence(1, 500))"))
        .drop("copy")
    )
    expected, actual = (
        train_quality_model(df, labels) for df in (docs, docs.union(duplicates))
    )
    assert expected.bias == actual.bias and np.array_equal(
        expected.weights, actual.weights
    )
