"""Boundary tests for benchmark overlap detection on the broadcast and join paths. The benchmark is synthetic."""

import numpy as np
import pytest

from marketbars.llm import decontamination, queries, queries_sql
from marketbars.llm.decontamination import decontaminate, find_contamination
from marketbars.llm.defaults import TABLES, read_corpus_table
from marketbars.llm.tables import save
from marketbars.llm.words import ALPHANUMERIC_TABLE, WordSpans
from tests.llm.support import assert_matches_sql, collect_by_doc_id, make_corpus, prose
from tests.support import make_df

BENCHMARK_WORDS = prose(1000, 20).split()
WINDOW = " ".join(BENCHMARK_WORDS[:13])
TEXTS = [
    f"{prose(1, 247)} {WINDOW}",
    f"{prose(2, 248)} ({WINDOW}).",
    " ".join(BENCHMARK_WORDS[:12]),
    ", \n".join(BENCHMARK_WORDS[2:]).replace("a", "A"),
    "What is 2+2? what-is",
    "what",
    "is 2 2",
    None,
]


@pytest.fixture
def benchmark_items(spark):
    items = [
        (2, " ".join(BENCHMARK_WORDS)),
        (10, " ".join(BENCHMARK_WORDS[5:])),
        (3, "What is 2 + 2?"),
        (None, "what is"),
    ]
    return make_df(spark, TABLES["benchmark"], [*items, items[0], (4, "?"), (5, None)])


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 150])
def test_counts_hits_once_and_flags_contamination_at_five_percent(
    spark, benchmark_items, max_broadcast_bytes
):
    result = find_contamination(
        make_corpus(spark, TEXTS),
        benchmark_items,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert collect_by_doc_id(
        result, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (260, 13, ["2"], True),
        (261, 13, ["2"], False),
        (12, 0, [], False),
        (18, 18, ["10", "2"], True),
        (6, 6, ["3"], True),
        (1, 0, [], False),
        (3, 0, [], False),
        (0, 0, [], False),
    ]


def test_drops_contaminated_documents_and_removes_matches_from_the_rest(
    spark, benchmark_items
):
    expected_text = f"{prose(2, 248)} ()."
    cleaned = decontaminate(make_corpus(spark, TEXTS), benchmark_items)
    assert collect_by_doc_id(cleaned, "text") == [expected_text, TEXTS[2], *TEXTS[5:]]
    assert collect_by_doc_id(cleaned, "n_chars")[0] == len(expected_text)
    assert collect_by_doc_id(
        decontaminate(make_corpus(spark, TEXTS), benchmark_items, drop=False), "text"
    )[3:5] == ["", "? "]


def test_join_path_matches_broadcast_path_without_materializing_text(
    spark, data_dir, monkeypatch
):
    saved_columns = []
    monkeypatch.setattr(
        decontamination, "save", lambda df: saved_columns.append(df.columns) or save(df)
    )
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    (size,) = items.selectExpr("sum(length(text))").first()
    join_df = find_contamination(docs, items, max_broadcast_bytes=size // 4)
    broadcast_df = find_contamination(docs, items)
    assert (
        collect_by_doc_id(join_df, *broadcast_df.columns)
        == collect_by_doc_id(broadcast_df, *broadcast_df.columns)
        and join_df.columns == broadcast_df.columns
    )
    assert len(saved_columns) == 2 and not any(
        "text" in columns for columns in saved_columns
    )


def test_empty_benchmark_leaves_documents_unchanged(spark, benchmark_items):
    assert (
        collect_by_doc_id(
            decontaminate(make_corpus(spark, TEXTS), benchmark_items.limit(0)), "text"
        )
        == TEXTS
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        WordSpans, "hashes", lambda words: np.ones(len(words.start), np.uint64)
    )
    index = decontamination._index_ngrams([("1", b"b c")], 13)
    assert list(
        decontamination._find_verified_hits(
            WordSpans([b"a b c d"], ALPHANUMERIC_TABLE), index
        )
    ) == [(0, 3, 6, {"1"})]


@pytest.mark.parametrize("tables", ["data_dir", "small_dir"])
def test_benchmark_overlap_matches_reference_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        queries.benchmark_overlap(spark, input_dir),
        queries_sql.BENCHMARK_OVERLAP,
        input_dir,
    )


def test_keeps_incidental_short_item_matches_in_clean_documents(spark, benchmark_items):
    texts = [f"{prose(3, 300)} What is that?", f"What is {prose(4, 400)} [{WINDOW}]"]
    for drop in (True, False):
        cleaned = decontaminate(make_corpus(spark, texts), benchmark_items, drop=drop)
        assert collect_by_doc_id(cleaned, "text") == [
            texts[0],
            f"What is {prose(4, 400)} []",
        ]


def test_shared_ngram_reports_all_matching_item_ids(spark):
    items = make_df(
        spark,
        TABLES["benchmark"],
        [(item_id, f"{WINDOW} {item_id}") for item_id in range(2000)],
    )
    result = find_contamination(make_corpus(spark, [f"{WINDOW} " * 5000]), items)
    assert collect_by_doc_id(result, "n_hit", "item_ids") == [
        (13 * 5000, sorted(map(str, range(2000))))
    ]
