"""Tests for content-defined chunking (against a byte-by-byte reference) and substring deduplication."""

import random
import re
from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from marketbars.llm.substrings import GEAR, Chunks, drop_repeated_passages
from tests.llm.support import collect_by_doc_id, make_corpus, prose


def compute_chunks(*texts, radius=16):
    chunks_by_text = [[] for _ in texts]
    chunks = Chunks(list(texts), radius)
    for text_idx, start, end in zip(chunks.owner, chunks.start, chunks.end):
        chunks_by_text[text_idx].append(
            texts[text_idx][
                start - chunks.text_start[text_idx] : end - chunks.text_start[text_idx]
            ]
        )
    return chunks_by_text


def brute_force_chunks(text, radius):
    data = b" " * 16 + text.replace(b"\n", b" ")
    rolling_hash = 0
    ranks = []
    for i, byte in enumerate(data):
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
        ranks.append(
            0
            if byte <= 32 or byte >> 6 == 2
            else rolling_hash >> 1 | (data[i - 1] <= 32) << 15 | 1
        )
    ranks = [0] * radius + ranks[16:] + [0] * radius
    boundaries, anchor, stride_idx = [0], 0, 0
    for i in range(1, len(text)):
        if 0 < ranks[i + radius] == max(ranks[i : i + 2 * radius + 1]):
            if ranks[i + radius] > max(ranks[i : i + radius]):
                boundaries, anchor, stride_idx = [*boundaries, i], i, 0
            elif (i - anchor) // (2 * radius) > stride_idx:
                boundaries, stride_idx = [*boundaries, i], (i - anchor) // (2 * radius)
    return [
        text[start:end] for start, end in pairwise([*boundaries, len(text)]) if text
    ]


@given(
    st.lists(st.text("ab \n電é", max_size=200), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_chunks_match_rolling_hash_reference_and_respect_utf8_boundaries(texts, radius):
    chunks_by_text = compute_chunks(*(text.encode() for text in texts), radius=radius)
    assert chunks_by_text == [
        brute_force_chunks(text.encode(), radius) for text in texts
    ]
    assert [
        "".join(chunk.decode() for chunk in chunks) for chunks in chunks_by_text
    ] == texts


def test_insertion_changes_only_nearby_chunks():
    text = prose(1, 2000).encode()
    before, after = compute_chunks(
        text, b"x " + text[:5000] + b"inserted" + text[5000:]
    )
    assert len(before) > 300 and len(set(before) - set(after)) <= 6


def test_keeps_only_first_occurrence_of_fifty_word_passages(spark):
    passages = [prose(1000 + seed, 51) for seed in range(40)]
    texts = [
        f"{prose(seed, 30 + seed)} {passages[seed % 40]} {prose(500 + seed, 40)}"
        for seed in range(120)
    ]
    texts += [
        f"{prose(seed)} {prose(999, 12)} {prose(seed + 1)}" for seed in (200, 300)
    ]
    deduped = collect_by_doc_id(
        drop_repeated_passages(make_corpus(spark, texts).repartition(3)), "text"
    )
    assert deduped[:40] == texts[:40] and deduped[120:] == texts[120:]
    for seed in range(40, 120):
        assert passages[seed % 40] not in deduped[seed]
        assert deduped[seed].startswith(prose(seed, 30 + seed)) and deduped[
            seed
        ].endswith(prose(500 + seed, 40))


def test_deduplicates_rewrapped_passages_and_single_word_runs(spark):
    texts = [
        prose(1),
        prose(1).replace(" ", "\n", 50),
        "so " * 60,
        f"{prose(2)} {'so ' * 90}{prose(3)}",
    ]
    deduped = collect_by_doc_id(
        drop_repeated_passages(make_corpus(spark, texts)), "text"
    )
    assert deduped[:2] == [prose(1), ""] and deduped[3].count("so ") < 30


def find_repeated_bytes(texts):
    """Return, per text, the byte offsets in previously seen 128-byte or 50-word windows, and those in 51-word ones."""
    seen, results = set(), []
    for text in (text.encode().replace(b"\n", b" ") for text in texts):
        word_spans, offsets_by_size = [
            word.span() for word in re.finditer(rb"\S+", text)
        ], {}
        windows = {128: [(start, start + 128) for start in range(len(text) - 127)]}
        windows |= {
            n: [
                (first[0], last[1])
                for first, last in zip(word_spans, word_spans[n - 1 :])
            ]
            for n in (50, 51)
        }
        for size, spans in windows.items():
            offsets_by_size[size] = set()
            for start, end in spans:
                offsets_by_size[size].update(
                    range(start, end) if (size, text[start:end]) in seen else ()
                )
                seen.add((size, text[start:end]))
        results.append(
            (offsets_by_size[128] | offsets_by_size[50], offsets_by_size[51])
        )
    return results


def test_removed_spans_are_consistent_with_brute_force_window_comparison(spark):
    rng = random.Random(0)
    parts = [prose(seed, 60) for seed in range(10)] + [
        "電気通信".join(prose(99).split()),
        "la " * 400,
    ]
    parts += [" ".join(rng.choices(alphabet, k=51)) for alphabet in ("01", "abcdefgh")]
    texts = [
        "\n".join(parts[i * step % 14] for step in (1, 3, 5, 3)) for i in range(20)
    ] * 2
    texts += [
        f"{prose(200 + i, 9)} {part} {prose(300 + i, 9)}"
        for i, part in enumerate(parts)
    ]
    deduped = drop_repeated_passages(make_corpus(spark, texts).repartition(3))
    rows = collect_by_doc_id(
        deduped, "text", "n_chars", "removed_bytes", "removed_spans"
    )
    for text, (deduped_text, n_chars, n_removed, spans), (allowed, expected) in zip(
        texts, rows, find_repeated_bytes(texts)
    ):
        removed = {offset for span in spans for offset in range(*span)}
        assert removed <= allowed and len(removed & expected) >= 0.6 * len(expected)
        assert deduped_text.encode() == bytes(
            byte for offset, byte in enumerate(text.encode()) if offset not in removed
        )
        assert (n_chars, n_removed) == (len(deduped_text), len(removed))
    assert [row[0] for row in rows[20:40]] == [""] * 20


def test_preserves_random_digit_tables_despite_shared_small_chunks(spark):
    rng = random.Random(1)
    texts = [
        "\n".join(" ".join(rng.choices("01", k=20)) for _ in range(20))
        for _ in range(300)
    ]
    assert (
        collect_by_doc_id(drop_repeated_passages(make_corpus(spark, texts)), "text")
        == texts
    )


def test_deduplicates_short_word_passages_but_not_phrases(spark):
    def make_short_words(seed, count):
        return " ".join(
            word[:2]
            for word in prose(seed, count).replace("é", "e").replace("ü", "u").split()
        )

    shared = [make_short_words(seed, 55) for seed in range(20)] + [
        make_short_words(seed, 20) for seed in range(20, 40)
    ]
    texts = [
        f"{prose(100 + seed, 40)} {shared[seed % 40]} {prose(500 + seed, 40)}"
        for seed in range(80)
    ]
    deduped = collect_by_doc_id(
        drop_repeated_passages(make_corpus(spark, texts)), "text"
    )
    assert [seed for seed in range(80) if deduped[seed] != texts[seed]] == list(
        range(40, 60)
    )
