"""Tokenise documents and pack them into training sequences of several permitted lengths.

Packing is best-fit decreasing for bins of variable size and cost (Crainic et al., 2011). A document is split only if
it exceeds the longest sequence (Ding et al., 2024).
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import IntegralType

from marketbars.llm.tables import ROW_KEY, with_row_key
from marketbars.llm.texts import blocks, encode_utf8
from marketbars.llm.vocabulary import encode_text

# The %s placeholder is the document id type.
_CHUNKS_SCHEMA = f"{ROW_KEY} bigint, doc_id %s, start int, length int, tokens binary"
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, capacity int, n_tokens int, "
    "doc_ids array<%s>, starts array<int>, lengths array<int>, input_ids array<int>"
)


def sequence_costs(
    *lengths: int, overhead: float = 128, attention_parity: float = 32_768
) -> dict[int, float]:
    """Estimate the training cost of one sequence of each length: fixed overhead, one unit per token, and attention.

    The attention cost is quadratic in the length and equals the token cost at length `attention_parity`.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    tokenizer: tiktoken.Encoding,
    costs: Mapping[int, float],
    *,
    group_bytes: int = 1 << 22,
) -> DataFrame:
    """Pack all tokens of all documents into sequences whose lengths are the keys of `costs`.

    Each document is tokenised without truncation and ends with the end-of-text token. Each output row is one sequence:
    a unique `sequence_id`, its `capacity`, its `n_tokens` unpadded `input_ids`, and per-chunk arrays of `doc_ids`
    (integers, otherwise cast to strings), `starts` (the chunk's token offset in its document) and `lengths`.

    Chunks are hash-partitioned into groups of about `group_bytes` of text, which are packed independently. This takes
    one shuffle; neither a large source nor a very long document skews the group sizes.

    A null or empty text produces a single end-of-text token. Rows are not deduplicated, and null ids are preserved.
    Chunks of equal length are packed in id order. Empty input gives no sequences. Other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise ValueError("give at least one sequence length, and only positive ones")
    id_type = (
        "bigint"
        if isinstance(docs.select("doc_id").schema[0].dataType, IntegralType)
        else "string"
    )
    docs = with_row_key(
        docs.select(col("doc_id").cast(id_type), encode_utf8().alias("text"))
    )
    row_overhead_bytes = 64
    total_bytes = (
        docs.agg(F.sum(F.length("text").cast("bigint") + row_overhead_bytes)).first()[0]
        or 0
    )
    token_type = np.min_scalar_type(tokenizer.max_token_value)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    tokenise = partial(
        _tokenise,
        tokenizer=broadcast_tokenizer,
        longest=max(costs),
        token_type=token_type,
    )
    chunks = docs.mapInArrow(tokenise, _CHUNKS_SCHEMA % id_type)
    grouped = chunks.withColumn(
        "group", pmod(xxhash64(ROW_KEY, "start"), lit(total_bytes // group_bytes + 1))
    )
    output_schema = _SEQUENCES_SCHEMA % id_type
    return grouped.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, costs, token_type), output_schema
    )


def best_fit_decreasing(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack lengths, longest first, into bins. Returns each bin's capacity and the indices of its items.

    Each item goes into the open bin with the tightest fit. If none has room, a new bin is opened with the lowest cost
    per token among the sizes that fit the item. Finally, each bin is resized to the cheapest size that fits its items.
    """
    sizes_by_unit_cost = sorted(costs, key=lambda size: (costs[size] / size, -size))
    sizes_by_cost = sorted(costs, key=lambda size: (costs[size], size))
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        length = lengths[item]
        if (best_fit := bisect_left(open_bins, (length, 0))) < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit)
        else:
            free_space = next(size for size in sizes_by_unit_cost if size >= length)
            bin_idx = len(bins)
            bins.append([])
        bins[bin_idx].append(item)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))
    bin_loads = (sum(lengths[item] for item in items) for items in bins)
    return [
        (next(size for size in sizes_by_cost if size >= load), items)
        for load, items in zip(bin_loads, bins)
    ]


def _tokenise(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    longest: int,
    token_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    encoding = tokenizer.value
    fields = {"start": pa.int32(), "length": pa.int32(), "tokens": pa.binary()}

    def chunk_document(doc: dict) -> Iterator[dict]:
        encoded = encode_text(encoding, doc["text"].decode(errors="replace"))
        tokens = np.concatenate(
            [encoded, [encoding.eot_token]], dtype=token_type, casting="unsafe"
        )
        for start in range(0, len(tokens), longest):
            chunk = tokens[start : start + longest]
            yield doc | {
                "start": start,
                "length": len(chunk),
                "tokens": chunk.tobytes(),
            }

    for batch in batches:
        schema = pa.schema(
            {ROW_KEY: pa.int64(), "doc_id": batch["doc_id"].type} | fields
        )
        for rows in blocks(batch["text"]):
            chunks = [
                chunk
                for doc in batch[rows].to_pylist()
                for chunk in chunk_document(doc)
            ]
            yield pa.RecordBatch.from_pylist(chunks, schema=schema)


def _pack_group(
    chunks: pa.Table, costs: Mapping[int, float], token_type: np.dtype
) -> pa.Table:
    chunks = chunks.sort_by([(ROW_KEY, "ascending"), ("start", "ascending")])
    capacities, bins = zip(*best_fit_decreasing(chunks["length"].to_pylist(), costs))
    chunks = chunks.take([item for items in bins for item in items])
    chunk_offsets = np.cumsum([0, *map(len, bins)], dtype=np.int32)
    token_offsets = np.cumsum([0, *chunks["length"].to_pylist()], dtype=np.int32)[
        chunk_offsets
    ]
    tokens = np.frombuffer(b"".join(chunks["tokens"].to_pylist()), token_type).astype(
        np.int32
    )

    def collect_per_sequence(column: str) -> pa.Array:
        return pa.ListArray.from_arrays(chunk_offsets, chunks[column].combine_chunks())

    return pa.table(
        {
            "sequence_id": (chunks["group"][0].as_py() << 32) + np.arange(len(bins)),
            "capacity": np.array(capacities, np.int32),
            "n_tokens": np.diff(token_offsets),
            "doc_ids": collect_per_sequence("doc_id"),
            "starts": collect_per_sequence("start"),
            "lengths": collect_per_sequence("length"),
            "input_ids": pa.ListArray.from_arrays(token_offsets, tokens),
        }
    )
