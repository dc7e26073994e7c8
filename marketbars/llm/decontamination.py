"""Find and remove the passages of a corpus that come from evaluation benchmarks."""

from collections.abc import Callable, Collection, Iterator
from functools import cache, partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    shiftrightunsigned,
    struct,
)

from marketbars.llm.tables import (
    ROW_KEY,
    join_on_row_key,
    group_overlapping_spans,
    save,
    with_row_key,
)
from marketbars.llm.texts import (
    SPANS_TYPE,
    annotate,
    count_words,
    remove_spans,
    filter_spans,
    encode_utf8,
)
from marketbars.llm.words import ALPHANUMERIC_TABLE, ALPHANUMERIC_WORD, WordSpans, mix64

_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
)
_INPUT = "_marketbars_input"
_LEAKS = "_marketbars_leaks"
_WINDOWS_SCHEMA = "n_words bigint, windows array<struct<first:int,n:int,start:int,end:int,hash:bigint,ngram:binary>>"

# Approximate ratio of index size (hashes plus the text used to verify hits) to benchmark text size.
_INDEX_SIZE_FACTOR = 8
# Each hash sets one Bloom filter bit per shift. Its upper bits select the 64-bit word that holds those bits.
_BLOOM_BIT_SHIFTS = (0, 6, 12, 18, 24)
_BLOOM_WORD_SHIFT = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    percent: int = 5,
    max_broadcast_bytes: int = 1 << 27,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark items (`item_id`, `text`).

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Any `window` consecutive words
    of an item form a benchmark n-gram; a shorter item forms a single n-gram. The n-gram hashes are broadcast, every
    document window is looked up, and hash matches are verified by comparing the words.

    Adds `n_words`, `n_hit` (words covered by a benchmark n-gram), `hit_spans` (their byte ranges), `item_ids` (as
    sorted strings) and `contaminated` (at least one word, and at least `percent` percent of all words, matched).

    The texts are scanned once. If the benchmark text and its hashes fit in `max_broadcast_bytes`, tasks verify matches
    locally without a shuffle. Otherwise Spark aggregates the hashes into a Bloom filter of at most that size, and the
    candidate windows are verified with a join. Both strategies give the same result.

    Texts and items that are null or have no words match nothing. Items with a null id still match but are omitted from
    `item_ids`, which is deduplicated. Rows of `docs` are processed independently, so empty input gives empty output.
    Existing columns with the same names as the added ones are overwritten.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select(col("item_id").cast("string"), encode_utf8().alias("text"))
    (size,) = items.selectExpr(
        "coalesce(sum(length(text) + coalesce(length(item_id), 0) + 8L), 0)"
    ).first()
    if size * _INDEX_SIZE_FACTOR <= max_broadcast_bytes:
        normalised = [
            (item_id, b" ".join(bytes(text).translate(ALPHANUMERIC_TABLE).split()))
            for item_id, text in items.collect()
        ]
        index = _index_ngrams(
            [(item_id, words) for item_id, words in normalised if words], window
        )
        annotated = annotate(
            docs,
            partial(_scan, docs.sparkSession.sparkContext.broadcast(index)),
            _CONTAMINATION_SCHEMA,
        )
    else:
        annotated = _find_by_join(docs, items, window, max_broadcast_bytes)
    meets_threshold = 100 * col("n_hit") >= percent * col("n_words")
    return annotated.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    drop: bool = True,
    cut: bool = True,
    window: int = 13,
    **kwargs,
) -> DataFrame:
    """Drop contaminated documents (`drop`) and remove matched spans from the rest (`cut`), keeping the input columns.

    In uncontaminated documents, only spans of at least `window` words are removed. Shorter spans match by chance: an
    item "yes" would otherwise remove that word from the whole corpus.

    See `find_contamination` for additional arguments and edge cases.
    """

    def is_leak(data: Column, start: Column, end: Column) -> Column:
        return col("contaminated") | (
            count_words(data, start, end, ALPHANUMERIC_WORD) >= window
        )

    annotated = find_contamination(
        docs.select(struct("*").alias(_INPUT), "text"),
        benchmark,
        window=window,
        **kwargs,
    )
    filtered = annotated.filter("NOT contaminated") if drop else annotated
    docs_with_leaks = filtered.withColumn(
        _LEAKS, filter_spans("hit_spans", is_leak)
    ).select(f"{_INPUT}.*", _LEAKS)
    return (remove_spans(docs_with_leaks, _LEAKS) if cut else docs_with_leaks).drop(
        _LEAKS
    )


def _find_by_join(
    docs: DataFrame, items: DataFrame, window: int, max_filter_bytes: int
) -> DataFrame:
    item_windows = annotate(
        items, partial(_extract_benchmark_ngrams, window), _WINDOWS_SCHEMA
    ).select("item_id", inline("windows"))
    ngrams = save(item_windows.select("item_id", "n", "hash", "ngram"))
    n_ngrams, lengths = ngrams.agg(count("*"), collect_set("n")).first()
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(ngrams, max(min(n_ngrams, max_filter_bytes // 8), 1))
    )

    docs = with_row_key(docs)
    scanned = save(
        annotate(
            docs.select(ROW_KEY, "text"),
            partial(_find_candidate_windows, bloom, lengths),
            _WINDOWS_SCHEMA,
        ).drop("text")
    )
    candidates = scanned.select(ROW_KEY, inline("windows"))
    merged_spans = group_overlapping_spans(
        candidates.join(ngrams.select("ngram").distinct(), "ngram")
    ).agg(
        expr("struct(min(start) AS start, max(end) AS end) AS span"),
        expr("max(first + n) - min(first) AS words"),
    )
    hits = merged_spans.groupBy(ROW_KEY).agg(
        F.sum("words").alias("n_hit"), collect_list("span").alias("spans")
    )
    matched_items = (
        candidates.select(ROW_KEY, "ngram")
        .distinct()
        .join(ngrams.select("ngram", "item_id").distinct(), "ngram")
    )
    item_ids_by_doc = matched_items.groupBy(ROW_KEY).agg(
        collect_set("item_id").alias("names")
    )
    annotations = scanned.join(
        hits.join(item_ids_by_doc, ROW_KEY), ROW_KEY, "left"
    ).selectExpr(
        ROW_KEY,
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "sort_array(coalesce(spans, array())) AS hit_spans",
        "sort_array(coalesce(names, array())) AS item_ids",
    )
    return join_on_row_key(docs, annotations)


def _build_bloom_filter(ngrams: DataFrame, size: int) -> np.ndarray:
    """Build a Bloom filter of `size` 64-bit words by aggregating the n-gram hashes in Spark."""
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    word_masks = (
        ngrams.groupBy(shiftrightunsigned("hash", _BLOOM_WORD_SHIFT) % size)
        .agg(expr(f"bit_or({mask_expr})"))
        .toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bloom.view(np.uint64)


def _extract_benchmark_ngrams(window: int, items: list[bytes]) -> dict:
    words = WordSpans(items, ALPHANUMERIC_TABLE)
    item_window = np.minimum(words.counts, window)
    return _list_windows(
        words,
        set(item_window.tolist()),
        lambda n, first, _: np.flatnonzero(item_window[words.owner[first]] == n),
    )


def _find_candidate_windows(
    bloom: Broadcast, lengths: list[int], texts: list[bytes]
) -> dict:
    def probe_bloom_filter(n: int, first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        bloom_words = bloom.value[(hashes >> _BLOOM_WORD_SHIFT) % len(bloom.value)]
        indices = np.arange(len(hashes))
        for shift in _BLOOM_BIT_SHIFTS:
            indices = indices[
                bloom_words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices

    return _list_windows(
        WordSpans(texts, ALPHANUMERIC_TABLE), lengths, probe_bloom_filter
    )


def _list_windows(
    words: WordSpans, lengths: Collection[int], selector: Callable[..., np.ndarray]
) -> dict:
    """List the windows of each text that `selector` picks, given their length, first-word indices and hashes."""
    windows = [[] for _ in words.counts]
    word_offsets = np.cumsum(words.counts) - words.counts
    for n, first, rolling_hashes in words.ngrams(words.hashes(), lengths):
        selected = selector(n, first, hashes := mix64(rolling_hashes))
        first, text_indices = first[selected], words.owner[first[selected]]
        positions = (
            text_indices,
            first - word_offsets[text_indices],
            words.offset[text_indices],
            words.start[first],
            words.end[first + n - 1],
        )
        for text_idx, word_idx, offset, start, end, ngram_hash in np.stack(
            [*positions, hashes[selected].view(np.int64)], 1
        ).tolist():
            ngram = b" ".join(words.data[start:end].split())
            windows[text_idx].append(
                (word_idx, n, start - offset, end - offset, ngram_hash, ngram)
            )
    return {"n_words": words.counts, "windows": windows}


def _index_ngrams(items: list[tuple[str | None, bytes]], window: int) -> dict:
    """Index the benchmark n-grams: sorted hashes, their positions in the items, and a prefilter of occupied slots."""
    words = WordSpans([text for _, text in items], ALPHANUMERIC_TABLE)
    item_window = np.minimum(words.counts, window)
    lengths = sorted(set(item_window.tolist()))
    hashes = [np.empty(0, np.uint64)]
    positions = [np.empty((0, 3), np.int32)]
    for n, first, ngram_hashes in words.ngrams(words.hashes(), lengths):
        length_mask = item_window[words.owner[first]] == n
        first = first[length_mask]
        hashes.append(ngram_hashes[length_mask])
        positions.append(
            np.stack(
                [words.owner[first], words.start[first], words.end[first + n - 1]],
                1,
                dtype=np.int32,
            )
        )
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    slot_bits = max(20, (8 * len(hashes)).bit_length())
    shift = np.uint64(64 - slot_bits)
    occupied = np.zeros(1 << slot_bits, bool)
    occupied[hashes >> shift] = True
    return {
        "item_ids": [item_id for item_id, _ in items],
        "text": words.data,
        "lengths": lengths,
        "hashes": hashes[order],
        "places": np.concatenate(positions)[order],
        "occupied": occupied,
        "shift": shift,
    }


def _find_verified_hits(
    words: WordSpans, index: dict
) -> Iterator[tuple[int, int, int, frozenset]]:
    """Yield the text index, byte range in `words.data` and item ids of each window that matches a benchmark n-gram.

    Verification is cached per n-gram, since the same instruction may appear in thousands of items and documents.
    """

    @cache
    def lookup_item_ids(ngram: bytes, low: int, high: int) -> frozenset:
        positions = index["places"][low:high].tolist()
        return frozenset(
            index["item_ids"][item]
            for item, left, right in positions
            if index["text"][left:right] == ngram
        )

    for n, first, hashes in words.ngrams(words.hashes(), index["lengths"]):
        candidates = np.flatnonzero(
            index["occupied"][(hashes >> index["shift"]).view(np.int64)]
        )
        first, hashes = first[candidates], hashes[candidates]
        low, high = (
            np.searchsorted(index["hashes"], hashes, side) for side in ("left", "right")
        )
        matches = np.stack(
            [
                words.owner[first],
                words.start[first],
                words.end[first + n - 1],
                low,
                high,
            ],
            1,
        )
        for text_idx, start, end, low, high in matches[low < high].tolist():
            if ids := lookup_item_ids(
                b" ".join(words.data[start:end].split()), low, high
            ):
                yield text_idx, start, end, ids


def _scan(index: Broadcast, texts: list[bytes]) -> list[dict]:
    words = WordSpans(texts, ALPHANUMERIC_TABLE)
    offsets = words.offset.tolist()
    spans = [[] for _ in texts]
    item_ids = [{frozenset()} for _ in texts]
    for text_idx, start, end, ids in _find_verified_hits(words, index.value):
        spans[text_idx].append((start - offsets[text_idx], end - offsets[text_idx]))
        item_ids[text_idx].add(ids)
    return [
        {
            "n_words": n_words,
            "n_hit": sum(
                len(words.data[offset + start : offset + end].split())
                for start, end in merged
            ),
            "hit_spans": merged,
            "item_ids": sorted(frozenset.union(*ids) - {None}),
        }
        for n_words, offset, merged, ids in zip(
            words.counts.tolist(), offsets, map(_merge, spans), item_ids
        )
    ]


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
