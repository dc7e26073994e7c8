"""Deduplicate passages across a corpus using content-defined chunking with a gear rolling hash.

The gear hash (Xia et al., 2014) shifts its state by one bit and adds a random number for each byte, so a 16-bit hash
depends only on the last 16 bytes. Chunk boundaries are placed where the hash is highest within `radius` bytes on either
side. They thus depend only on local content: an insertion affects only nearby chunks, and two copies of a passage are
chunked the same way at any offset. Unlike a bitmask test, this rule produces no tiny chunks and few long ones, so
little is missed at the ends of a duplicate. Where text repeats within the radius, as in a run of one word, all local
maxima are tied; these regions are split about once per average chunk length.

Small chunks detect a passage at any offset, but in a large corpus most of them also occur elsewhere by chance. A short
chunk is therefore hashed together with the text after it, and is removed only if that whole span occurred earlier.
"""

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_digest

from marketbars.llm.tables import (
    ROW_KEY,
    join_on_row_key,
    group_overlapping_spans,
    with_row_key,
)
from marketbars.llm.texts import SPANS_TYPE, blocks, remove_spans, encode_utf8
from marketbars.llm.words import WHITESPACE_TABLE

GEAR = np.frombuffer(shake_128(b"gear").digest(512), "<u2")
GEAR_BITS = 16


def drop_repeated_passages(
    docs: DataFrame, *, min_bytes: int = 128, passage_words: int = 50, radius: int = 16
) -> DataFrame:
    """Remove duplicate passages from the texts, and add `removed_spans` (input byte ranges) and `removed_bytes`.

    Chunks average about twice `radius`, and each is extended to at least `min_bytes`; shorter matches are common
    phrases. A chunk is removed if its digest occurs earlier, ordered by `doc_id` and then offset, so the first
    occurrence is always kept. Boundaries fall between words where possible, and never inside a character. Line breaks
    and tabs are treated as spaces, so a rewrapped passage still counts as a duplicate.

    A passage of very short words may contain no such chunk, so there every run of `passage_words` words is also a chunk.

    Null, empty and short texts are unchanged, and no rows are dropped: a later copy of an entire text, such as a
    duplicate row, ends up with an empty text. Null ids sort last. Empty input gives empty output. Existing
    `removed_spans` and `removed_bytes` columns are replaced.
    """
    if min(radius, min_bytes, passage_words) < 1:
        raise ValueError("radius, min_bytes and passage_words must be at least 1")
    docs = with_row_key(docs)
    duplicate_chunks = _find_duplicate_chunks(
        docs,
        partial(digest_texts, radius=radius, min_bytes=min_bytes, words=passage_words),
    )
    merged_spans = group_overlapping_spans(duplicate_chunks).agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    spans_per_doc = merged_spans.groupBy(ROW_KEY).agg(
        sort_array(collect_list("span")).alias("removed_spans")
    )
    removed_spans = coalesce("removed_spans", array().cast(SPANS_TYPE))
    removed_bytes = expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    annotated_df = (
        join_on_row_key(docs, spans_per_doc, "left")
        .withColumn("removed_spans", removed_spans)
        .withColumn("removed_bytes", removed_bytes)
    )
    return remove_spans(annotated_df, "removed_spans")


def _find_duplicate_chunks(docs: DataFrame, digest_block: Callable) -> DataFrame:
    """Return all chunks except the first occurrence of each digest.

    Duplicates within a batch are resolved map-side to limit skew: even a chunk found in every document sends only one
    row per batch to its digest's group. The resolved (`settled`) rows are shuffled under their own synthetic keys.
    """
    schema = f"{ROW_KEY} bigint, start int, end int, digest bigint"
    chunks = docs.select(ROW_KEY, encode_utf8().alias("text")).mapInArrow(
        partial(_chunk_batches, digest_block=digest_block), schema
    )
    is_batch_duplicate = col("digest").isNull()
    chunks = chunks.withColumns(
        {
            "settled": is_batch_duplicate,
            "digest": coalesce("digest", xxhash64(ROW_KEY, "start")),
        }
    )
    occurrence_number = row_number().over(
        Window.partitionBy("digest").orderBy("settled", ROW_KEY, "start")
    )
    return (
        chunks.withColumn("copy_no", occurrence_number)
        .filter("settled OR copy_no > 1")
        .select(ROW_KEY, "start", "end")
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], digest_block: Callable
) -> Iterator[pa.RecordBatch]:
    """For each batch, yield the first chunk per digest, then one null-digest row per merged run of duplicates."""
    column_names = [ROW_KEY, "start", "end", "digest"]
    for batch in batches:
        row_keys = batch[ROW_KEY].to_numpy()
        texts = batch["text"]
        block_results = []
        for row_slice in blocks(texts):
            text_idx, *chunk_fields = digest_block(texts[row_slice].to_pylist())
            block_results.append((text_idx + row_slice.start, *chunk_fields))
        text_idx, start, end, digest = map(np.concatenate, zip(*block_results))
        order = np.lexsort((row_keys[text_idx], digest))
        is_first = np.ones(len(text_idx), bool)
        is_first[order[1:]] = np.diff(digest[order]) != 0
        yield pa.record_batch(
            [
                row_keys[text_idx[is_first]],
                start[is_first],
                end[is_first],
                digest[is_first],
            ],
            names=column_names,
        )

        text_idx = text_idx[~is_first]
        start = start[~is_first]
        end = end[~is_first]
        running_max_end = np.maximum.accumulate(text_idx << 32 | end)
        run_starts = np.flatnonzero(
            text_idx << 32 | start > np.append(-1, running_max_end)[:-1]
        )
        null_digests = pa.nulls(len(run_starts), pa.int64())
        yield pa.record_batch(
            [
                row_keys[text_idx[run_starts]],
                start[run_starts],
                np.maximum.reduceat(end, run_starts),
                null_digests,
            ],
            names=column_names,
        )


class Chunks:
    """Chunks of texts concatenated in `data`, with each chunk's `start` and `end` offsets and text index (`owner`)."""

    def __init__(self, texts: list[bytes], radius: int) -> None:
        padding = b" " * max(radius, GEAR_BITS)
        self.data = padding.join([b"", *texts, b""]).translate(WHITESPACE_TABLE)
        sizes = np.array([len(text) for text in texts], np.int64)
        self.text_end = np.cumsum(sizes + len(padding))
        self.text_start = self.text_end - sizes

        peaks, tied_peaks = _find_local_maxima(self.data, radius)
        is_boundary = np.zeros(len(self.data), bool)
        is_boundary[peaks] = is_boundary[self.text_start[sizes > 0]] = True
        anchors = np.flatnonzero(is_boundary)
        prev_anchor = anchors[np.searchsorted(anchors, tied_peaks, "right") - 1]
        stride_start = tied_peaks - (tied_peaks - prev_anchor) % (2 * radius)
        is_boundary[
            tied_peaks[
                (stride_start > prev_anchor) & (np.diff(stride_start, prepend=-1) > 0)
            ]
        ] = True

        self.start = np.flatnonzero(is_boundary)
        self.owner = self.owner_of(self.start)
        self.end = np.minimum(
            np.append(self.start, len(self.data))[1:], self.text_end[self.owner]
        )

    def owner_of(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte offset."""
        return np.searchsorted(self.text_end, offsets, "right")


def digest_texts(
    texts: list[bytes], radius: int, min_bytes: int, words: int
) -> tuple[np.ndarray, ...]:
    """Return the extended chunks of `texts` in order, as arrays of text index, byte range and 64-bit digest."""
    chunks = Chunks(texts, radius)
    word_boundaries = (
        np.flatnonzero(np.diff(np.frombuffer(chunks.data, np.uint8) == ord(" "))) + 1
    )
    word_start = word_boundaries[0::2]
    word_end = word_boundaries[1::2]

    # Extend each chunk to the next space or boundary. One extra tail chunk covers those too close to the text's end.
    extendable_idx = np.flatnonzero(
        chunks.start + min_bytes <= chunks.text_end[chunks.owner]
    )
    start, text_idx = chunks.start[extendable_idx], chunks.owner[extendable_idx]
    next_boundary = chunks.end[np.searchsorted(chunks.end, start + min_bytes)]
    after_next_space = np.append(word_end + 1, len(chunks.data))[
        np.searchsorted(word_end + 1, start + min_bytes)
    ]
    extended_spans = start, np.maximum(
        np.minimum(next_boundary, after_next_space), chunks.end[extendable_idx]
    )
    last_idx = np.flatnonzero(np.diff(text_idx, append=-1))
    tail_spans = start[last_idx], chunks.text_end[text_idx[last_idx]]

    # The first boundary shared by two copies is almost always within `6 * radius` bytes of their start.
    run_end = word_end[words - 1 :]
    run_start = word_start[: len(run_end)]
    short_runs = np.flatnonzero(run_end - run_start < min_bytes + 6 * radius)
    short_runs = short_runs[
        run_end[short_runs] <= chunks.text_end[chunks.owner_of(run_start[short_runs])]
    ]

    start, end = map(
        np.concatenate,
        zip(extended_spans, tail_spans, (run_start[short_runs], run_end[short_runs])),
    )
    packed_spans = np.sort(start << 32 | end)
    start, end = np.divmod(
        packed_spans[np.diff(packed_spans, prepend=-1) != 0], 1 << 32
    )
    digests = b"".join(
        [
            xxh3_64_digest(chunks.data[left:right])
            for left, right in zip(start.tolist(), end.tolist())
        ]
    )
    text_idx = chunks.owner_of(start)
    start, end = (
        (offsets - chunks.text_start[text_idx]).astype(np.int32)
        for offsets in (start, end)
    )
    return text_idx, start, end, np.frombuffer(digests, "<i8")


def _find_local_maxima(data: bytes, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets of hash maxima within `radius`: those above all preceding values, and those tied with one."""
    byte_values = np.frombuffer(data, np.uint8)
    hashes = GEAR.take(byte_values)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    # Word starts rank above positions inside a word. Whitespace and UTF-8 continuation bytes get rank 0.
    is_whitespace = byte_values <= 0x20
    rank = np.zeros(len(byte_values), np.uint16)
    rank[1:] = hashes[1:] >> 1 | is_whitespace[:-1] * np.uint16(0x8000) | 1
    rank *= ~is_whitespace & (byte_values & 0xC0 != 0x80)
    window_max = _sliding_maximum(rank, radius)
    interior_rank = rank[radius:-radius]
    peaks = np.flatnonzero(
        (
            interior_rank
            >= np.maximum(window_max[: len(interior_rank)], window_max[radius + 1 :])
        )
        & (interior_rank > 0)
    )
    is_tied = interior_rank[peaks] == window_max[peaks]
    return peaks[~is_tied] + radius, peaks[is_tied] + radius


def _sliding_maximum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.maximum(values[:-step], values[step:])
        current_size = current_size + step
    return values
