"""Tests for word spans, text annotation, row numbers and row keys."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from marketbars.llm.tables import ROW_KEY, with_row_numbers, with_row_key
from marketbars.llm.texts import BLOCK_BYTES, annotate
from marketbars.llm.words import WHITESPACE_TABLE, WordSpans
from marketbars.session import configured
from tests.llm.support import collect_by_doc_id, make_corpus
from tests.support import make_df, values

BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\0", b"\xc3\xa9", b"a" * 7, b"b" * 30, b" ", b"\n"]
)


@given(st.lists(st.lists(BYTE_FRAGMENTS).map(b"".join)))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = WordSpans(texts, WHITESPACE_TABLE)
    expected = [word for text in texts for word in text.split()]
    assert [
        words.data[start:end] for start, end in zip(words.start, words.end)
    ] == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_ngrams_do_not_cross_document_boundaries():
    words = WordSpans([b"a b", b"", b"c a b"], WHITESPACE_TABLE)
    ((_, start_indices, hashes),) = words.ngrams(words.hashes(), [2])
    assert start_indices.tolist() == [0, 2, 3] and hashes[0] == hashes[2] != hashes[1]


def test_annotate_batches_whole_texts_and_evaluates_udf_once(spark):
    sizes = [BLOCK_BYTES * 3, 0, 5, BLOCK_BYTES, 1]
    annotated = annotate(
        make_corpus(spark, ["x" * size for size in sizes]),
        lambda texts: {"n": [*map(len, texts)]},
        "n int",
    )
    assert collect_by_doc_id(annotated, "n") == sizes
    assert (
        annotated.filter("n > 1")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("EvalPython")
        == 1
    )


def test_row_numbers_are_contiguous_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = with_row_numbers(spark.range(500), "place", desc("id"))
    assert values(numbered) == [(i, 499 - i) for i in range(500)]


def test_row_keys_are_unique_and_ordered_by_doc_id(spark):
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(None, "a"), (7, "b"), (7, "b"), (-3, None)],
    )
    assert values(with_row_key(docs), ROW_KEY, "doc_id") == [
        (0, -3),
        (1, 7),
        (2, 7),
        (3, None),
    ]


def test_row_keys_support_string_doc_ids(spark):
    docs = make_df(
        spark, "doc_id string, text string", [("page/b", "x"), ("07", "y"), ("7", "z")]
    )
    assert values(with_row_key(docs), ROW_KEY, "doc_id") == [
        (0, "07"),
        (1, "7"),
        (2, "page/b"),
    ]
