"""Test every operator and stage on nulls, empty and long texts, duplicate rows, column name conflicts and empty tables.

The IP address and the secret token are fake.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from marketbars.llm.decontamination import find_contamination
from marketbars.llm.defaults import (
    SEQUENCE_COSTS,
    TABLES,
    train_default_quality_model,
    read_corpus_table,
)
from marketbars.llm.licenses import filter_by_license, scan_licenses
from marketbars.llm.packing import pack_sequences
from marketbars.llm.pii import replace_personal_data
from marketbars.llm.quality_rules import filter_documents, judge_documents
from marketbars.llm.secret_scan import list_candidates, redact_secrets
from marketbars.llm.sharding import assign_shards
from marketbars.llm.simhash import near_duplicate_groups
from marketbars.llm.substrings import drop_repeated_passages
from tests.llm.support import prose
from tests.support import make_df

DUPLICATE_TEXT = prose(300)
LONG_TEXT = f"{prose(301, 60_000)} {'x' * 100_000} {prose(1000, 30)} MIT License 192.0.2.1 token=q7Rz2Lk9Xw4Bn8Vc3Jm6"
ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "", 0),
    (3, LONG_TEXT, "en", "web", len(LONG_TEXT)),
    (4, DUPLICATE_TEXT, "en", "web", len(DUPLICATE_TEXT)),
    (4, DUPLICATE_TEXT, "en", "web", len(DUPLICATE_TEXT)),
    (None, prose(302), None, "web", None),
]
CONFLICTING_COLUMNS = (
    "score count shard slot fingerprint component_id n_words n_hit hit_spans item_ids contaminated terms matches "
    "findings n_secrets entities removed_spans removed_bytes kept group limits start end length tokens position "
    "stratum place size first digest seats ring document quality draw features path value a.b"
).split()

NAMES = [
    *(
        "secrets",
        "substrings",
        "licenses",
        "simhash",
        "sharding",
        "packing",
        "pii",
        "overlap",
        "classifier",
        "rules",
    ),
    *("licensed", "filtered", "candidates", "joined_overlap"),
    *(name for name, _ in corpus_pipeline.STAGES),
]


@pytest.fixture(scope="module")
def results(spark, small_dir, secret_model, tokenizer):
    """Map each name to futures for its edge-case and empty inputs. Jobs run concurrently, as each uses few cores."""
    benchmark = read_corpus_table(spark, small_dir, "benchmark")
    operators = {
        "secrets": lambda docs: redact_secrets(docs, secret_model, path="source"),
        "substrings": drop_repeated_passages,
        "licenses": scan_licenses,
        "simhash": near_duplicate_groups,
        "sharding": lambda docs: assign_shards(docs, 16),
        "packing": lambda docs: pack_sequences(docs, tokenizer, SEQUENCE_COSTS),
        "pii": lambda docs: replace_personal_data(docs, "made up"),
        "overlap": lambda docs: find_contamination(docs, benchmark),
        "joined_overlap": lambda docs: find_contamination(
            docs, benchmark, max_broadcast_bytes=200
        ),
        "classifier": lambda docs: train_default_quality_model(spark, small_dir).score(
            docs
        ),
        "rules": judge_documents,
        "licensed": lambda docs: filter_by_license(docs, "public-domain"),
        "filtered": filter_documents,
        "candidates": list_candidates,
    }
    stages = dict(corpus_pipeline.STAGES)

    def run_transform(name, rows):
        extra_columns = (lit("extra").alias(column) for column in CONFLICTING_COLUMNS)
        docs = (
            make_df(spark, TABLES["documents"], rows)
            .coalesce(2)
            .select("*", *extra_columns)
        )
        return (
            stages[name](spark, docs, small_dir)
            if name in stages
            else operators[name](docs)
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: [pool.submit(run_transform, name, rows) for rows in (ROWS, [])]
            for name in NAMES
        }


@pytest.fixture
def found(results):
    """Return a helper that collects columns from an edge-case result, ordered by `doc_id` with nulls last."""

    def collect_columns(name, *columns):
        table = results[name][0].result()
        rows = (
            table.sort_by([(column, "ascending") for column in ("doc_id", *columns)])
            .select(columns)
            .to_pylist()
        )
        return [
            tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
        ]

    return collect_columns


@pytest.mark.parametrize("name", NAMES)
def test_empty_input_returns_no_rows_and_same_unique_columns(results, name):
    edge_case_result, empty_result = (future.result() for future in results[name])
    assert (
        empty_result.num_rows == 0
        and empty_result.column_names == edge_case_result.column_names
    )
    assert len(set(edge_case_result.column_names)) == edge_case_result.num_columns


@pytest.mark.parametrize(
    "name, column, expected",
    [
        ("secrets", "n_secrets", [0, 0, 1, 0, 0, 0]),
        ("licenses", "terms", [None, None, "permissive", None, None, None]),
        ("simhash", "component_id", [1, 1, 3, 4, 4, None]),
        ("simhash", "is_representative", [True, False, True, False, True, True]),
        ("sharding", "slot", [0] * 6),
        ("pii", "n_entities", [0, 0, 1, 0, 0, 0]),
        ("overlap", "n_hit", [0, 0, 30, 0, 0, 0]),
        ("joined_overlap", "n_hit", [0, 0, 30, 0, 0, 0]),
        ("licensed", "doc_id", [1, 2, 4, 4, None]),
        # A single very long word pushes the mean word length of LONG_TEXT over the limit.
        ("filtered", "doc_id", [4, 4, None]),
        ("candidates", "value", [LONG_TEXT[-20:]]),
        ("rules", "n_words", [0, 0, 60_035, 120, 120, 120]),
        ("rules", "base_failed", [True, True, False, False, False, False]),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_edge_case_rows_produce_expected_values(found, name, column, expected):
    assert found(name, column) == expected


@pytest.mark.parametrize(
    "name",
    ["secrets", "substrings", "licenses", "sharding", "pii", "overlap", "classifier"],
)
def test_other_columns_and_null_texts_pass_through(found, name):
    assert found(name, "doc_id", "lang", "source", "count", "a.b") == [
        (r[0], *r[2:4], "extra", "extra") for r in ROWS
    ]
    assert found(name, "text")[:2] == [None, ""]


def test_substring_dedup_only_affects_duplicate_row_and_repeated_character_run(found):
    null_text, empty_text, long_text, *other_texts = found("substrings", "text")
    assert (null_text, empty_text, other_texts) == (
        None,
        "",
        ["", DUPLICATE_TEXT, prose(302)],
    )
    (remaining_run,) = re.findall("x{20,}", long_text)
    assert len(remaining_run) < 150 and long_text == LONG_TEXT.replace(
        "x" * 100_000, remaining_run
    )


def test_equal_texts_get_equal_scores(found):
    scores = found("classifier", "score")
    assert (
        scores[0] == scores[1]
        and scores[3] == scores[4]
        and all(0 <= score <= 1 for score in scores)
    )


@pytest.mark.parametrize("name", ["packing", "best_fit_packing"])
def test_every_row_is_packed(results, name):
    rows = results[name][0].result().to_pylist()
    first_chunks = [
        (d, n)
        for row in rows
        for d, start, n in zip(row["doc_ids"], row["starts"], row["lengths"])
        if not start
    ]
    assert sorted(doc_id or 0 for doc_id, _ in first_chunks) == [0, 1, 2, 3, 4, 4] and {
        (1, 1),
        (2, 1),
    } <= set(first_chunks)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns(results, found, name):
    assert results[name][0].result().column_names == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    assert set(found(name, *CONFLICTING_COLUMNS)) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }


def test_stages_retain_expected_rows_and_text(found):
    ids = [row[0] for row in ROWS]
    scores = found("classifier", "score")
    assert found("quality_classifier", "doc_id") == [
        doc_id for doc_id, score in zip(ids, scores) if score >= 0.3
    ]
    assert found("simhash_near_dedup", "doc_id") == [1, 3, 4, None]
    texts = [row[1] for row in ROWS]
    assert found("benchmark_decontamination", "text") == [
        *texts[:2],
        LONG_TEXT.replace(prose(1000, 30), ""),
        *texts[3:],
    ]
    assert found("secret_scan", "text") == [
        *texts[:2],
        f"{LONG_TEXT[:-20]}[SECRET]",
        *texts[3:],
    ]
