"""Check the counts from the scan jobs against pure-Python reference implementations."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from marketbars.llm import queries
from tests.llm.support import collect_by_doc_id

LICENSE_NAMES = ("gnu general public license", "apache license", "cc by", "mit license")


@pytest.fixture(params=["data_dir", "small_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_document_texts(input_dir):
    return [
        text or ""
        for text in pq.read_table(f"{input_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    ]


def folded_words(text):
    return tuple(
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    )


def test_license_scan_finds_every_occurrence(spark, folder):
    names = [tuple(name.split()) for name in LICENSE_NAMES]
    expected = []
    for words in map(folded_words, read_document_texts(folder)):
        starts = [
            i
            for i in range(len(words))
            for name in names
            if words[i : i + len(name)] == name
        ]
        expected.append(
            (
                len(words),
                len(starts),
                min(starts, default=None),
                max(starts, default=None),
            )
        )
    assert (
        collect_by_doc_id(
            queries.license_scan(spark, folder),
            "n_words",
            "n_base",
            "first_word",
            "last_word",
        )
        == expected
    )


def test_benchmark_overlap_matches_brute_force_ngram_lookup(spark, folder):
    items_by_ngram, expected = defaultdict(set), []
    for item in pq.read_table(f"{folder}/benchmark.parquet").to_pylist():
        words = folded_words(item["text"] or "")
        for i in range(max(len(words) - 12, 1) if words else 0):
            items_by_ngram[words[i : i + 13]].add(str(item["item_id"]))
    lengths = set(map(len, items_by_ngram))
    for words in map(folded_words, read_document_texts(folder)):
        matches = [
            (i, n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in items_by_ngram
        ]
        covered = {pos for i, n in matches for pos in range(i, i + n)}
        ids = ",".join(
            sorted(
                {
                    item_id
                    for i, n in matches
                    for item_id in items_by_ngram[words[i : i + n]]
                }
            )
        )
        expected.append(
            (
                len(covered),
                sha256(ids.encode()).hexdigest(),
                bool(covered) and 20 * len(covered) >= len(words),
            )
        )
    assert (
        collect_by_doc_id(
            queries.benchmark_overlap(spark, folder),
            "n_hit",
            "items_sha256",
            "contaminated",
        )
        == expected
    )


def test_text_metrics_match_reference_word_and_line_counts(spark, folder):
    expected = []
    for text in read_document_texts(folder):
        words = re.findall(r"\S+", text, re.ASCII)
        lines = [line for line in text.split("\n") if line.encode().strip()]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        n_symbols = sum(map(text.count, "#*$%&|<>"))
        expected.append(
            (
                len(words),
                len("".join(words)),
                n_symbols,
                len(lines) - len(set(lines)),
                len(repeated),
            )
        )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert (
        collect_by_doc_id(queries.quality_verdicts(spark, folder), *metric_cols)
        == expected
    )
