"""Near-duplicate detection using SimHash and a Gray-order hierarchical index.

Fingerprints follow Charikar (2002). The index follows Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries over MapReduce" (2015): neighbours in Gray order share most of their bits, so a node can
represent a run of fingerprints by their common bits. Here that pattern is stored as two bitmasks, `ones` and `zeros`.
Bits that conflict between two nodes differ between all their members, and conflicts only accumulate further down the
tree, so a node pair with too many conflicts is pruned entirely.

The index is built once for each of `max_distance + 1` rotations of the fingerprints. A close pair matches on the whole
leading block of bits in at least one rotation, so any conflict in that block also prunes the pair. Each node is then
compared with a few neighbours, rather than a number that grows with the corpus, and no match is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
)
from xxhash import xxh64_digest

from marketbars.llm.tables import (
    ROW_KEY,
    join_on_row_key,
    save,
    with_row_numbers,
    with_row_key,
)
from marketbars.llm.texts import annotate
from marketbars.operators.graphs import connected_components
from marketbars.operators.joins import join_on_coarse_keys

HASH_SEED = 42
FANOUT = 32


def with_fingerprints(docs: DataFrame, *, shingle_words: int = 3) -> DataFrame:
    """Add `fingerprint`, a 64-bit SimHash with each bit set if over half of the text's XXH64 shingle hashes set it.

    Texts are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time. A text with too few
    words forms a single shingle, and a null or blank text has fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = b"".join(
            map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
        return int.from_bytes(np.packbits(majority).tobytes(), signed=True)

    return annotate(
        docs,
        lambda texts: {"fingerprint": list(map(compute_fingerprint, texts))},
        "fingerprint bigint",
    )


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per document with only `doc_id`, `fingerprint`, `component_id` and `is_representative`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. `component_id` is the smallest
    `doc_id` in the connected component, and exactly one row with that id is the component's representative.

    Null and blank texts form one component. At most one of a set of duplicate rows is a representative. Null ids sort
    last, so `component_id` is null only if no member has an id. Empty input gives empty output.
    """
    return _group_documents(
        with_row_key(docs.select("doc_id", "text")), shingle_words, max_distance
    ).drop(ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the representative of each group from `near_duplicate_groups`, with its columns unchanged."""
    docs = with_row_key(docs)
    return join_on_row_key(
        docs,
        _group_documents(docs, shingle_words, max_distance)
        .filter("is_representative")
        .select(ROW_KEY),
    )


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = with_fingerprints(
        docs.select(ROW_KEY, "doc_id", "text"), shingle_words=shingle_words
    ).drop("text")
    return group_fingerprints(save(fingerprints), max_distance)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, *, leaf_size: int = 1024
) -> DataFrame:
    """Add `component_id` and `is_representative` to a materialized table of `ROW_KEY`, `doc_id` and `fingerprint`.

    Fingerprints are deduplicated before the search, so a group of exact duplicates needs only one index entry.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be between 0 and 31")
    first_doc = struct(F.min(ROW_KEY).alias("row"), F.min("doc_id").alias("doc_id"))
    distinct_df = save(
        fingerprints.groupBy("fingerprint").agg(first_doc.alias("first"))
    )
    edges = _find_edges(distinct_df.select("fingerprint"), max_distance, leaf_size)
    components = save(
        distinct_df.join(
            connected_components(edges, []).toDF("fingerprint", "component"),
            "fingerprint",
        )
    )
    representatives = components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    matched_df = join_on_coarse_keys(components, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    representative_lookup = distinct_df.join(
        matched_df, "fingerprint", "left"
    ).selectExpr("fingerprint", "nvl(leader, first) AS leader")
    return join_on_coarse_keys(
        fingerprints, representative_lookup, ["fingerprint"]
    ).select(
        *fingerprints.columns,
        col("leader.doc_id").alias("component_id"),
        (col(ROW_KEY) == col("leader.row")).alias("is_representative"),
    )


def _find_edges(distinct_df: DataFrame, max_distance: int, leaf_size: int) -> DataFrame:
    """Return fingerprint edges (`src`, `dst`) with the same connected components as all pairs within `max_distance`.

    Spark traverses the index from its roots down to leaf pairs. Each pair is then searched within a task, so a dense
    cluster of similar fingerprints is distributed across many tasks.
    """
    count = distinct_df.count()
    leading = -1 << 64 - 64 // (max_distance + 1)
    leaves = _build_leaves(distinct_df, count, max_distance + 1, leaf_size)
    levels = [_build_parent_level(leaves)]
    while leaf_size * FANOUT ** len(levels) < count:
        levels.append(_build_parent_level(levels[-1]))

    conflict_bits = expr("(a.ones & b.zeros) | (a.zeros & b.ones)")
    is_candidate = (bit_count(conflict_bits) <= max_distance) & (
        conflict_bits.bitwiseAND(leading) == 0
    )
    pairs = levels[-1].selectExpr("turn", "members AS left", "members AS right")
    for level in [*reversed(levels[:-1]), leaves]:
        pairs = (
            pairs.select("turn", explode("left").alias("a"), "right")
            .select("turn", "a", explode("right").alias("b"))
            .filter((col("a.node") <= col("b.node")) & is_candidate)
            .selectExpr("turn", "a.node AS a", "b.node AS b")
            .join(
                level.selectExpr("turn", "node AS a", "members AS left"), ["turn", "a"]
            )
            .join(
                level.selectExpr("turn", "node AS b", "members AS right"), ["turn", "b"]
            )
        )
    search = partial(_search_leaves, max_distance=max_distance, leading=leading)
    edges = pairs.select("turn", "left", "right").mapInArrow(
        search, "turn int, src bigint, dst bigint"
    )
    inverse_rotation = f"64 - turn * {64 // (max_distance + 1)}"
    return edges.select(
        *(
            _rotate_left(endpoint, inverse_rotation).alias(endpoint)
            for endpoint in ("src", "dst")
        )
    )


def _rotate_left(column: str, bits: int | str) -> Column:
    return expr(
        f"shiftleft({column}, {bits}) | shiftrightunsigned({column}, 64 - ({bits}))"
    )


def _build_leaves(
    distinct_df: DataFrame, count: int, num_rotations: int, leaf_size: int
) -> DataFrame:
    """Build leaves of `leaf_size` rotated fingerprints in Gray order, for each rotation (`turn`).

    A leaf is shuffled once for every leaf it is compared with, so each entry stores only its eight-byte fingerprint.
    """
    rotations = array(
        *(
            _rotate_left("fingerprint", rotation * (64 // num_rotations))
            for rotation in range(num_rotations)
        )
    )
    entries = distinct_df.select(posexplode(rotations).alias("turn", "code"))
    entries = entries.withColumn("rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    gray_ordered_df = with_row_numbers(
        entries, "position", "turn", col("rank") < 0, "rank"
    )
    leaf_id = expr(f"(position - turn * {count}L) div {leaf_size}")
    return save(
        gray_ordered_df.groupBy("turn", leaf_id.alias("node")).agg(
            bit_and("code").alias("ones"),
            bit_and(bitwise_not("code")).alias("zeros"),
            sort_array(collect_list(struct("position", "code")))["code"].alias(
                "members"
            ),
        )
    )


def _build_parent_level(level: DataFrame) -> DataFrame:
    """Group every `FANOUT` adjacent nodes under a parent that stores their common bits and lists them as `members`."""
    return level.groupBy("turn", expr(f"node div {FANOUT}").alias("node")).agg(
        bit_and("ones").alias("ones"),
        bit_and("zeros").alias("zeros"),
        collect_list(struct("node", "ones", "zeros")).alias("members"),
    )


def _search_leaves(
    batches: Iterator[pa.RecordBatch], max_distance: int, leading: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rotation, *leaf_pair in zip(
            batch["turn"].to_numpy(), batch["left"], batch["right"]
        ):
            left, right = (leaf.values.to_numpy() for leaf in leaf_pair)
            left_idx, right_idx = _find_close_pairs(left, right, max_distance, leading)
            src, dst = _reduce_to_star_edges(left[left_idx], right[right_idx])
            if len(src):
                yield pa.RecordBatch.from_pydict(
                    {"turn": np.full(len(src), rotation), "src": src, "dst": dst}
                )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, leading: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of close pairs between two leaves, found by bisecting both leaves level by level."""

    def compute_common_bits(
        codes: np.ndarray, run_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(0, len(codes), run_length)
        return np.bitwise_and.reduceat(codes, starts), np.bitwise_and.reduceat(
            ~codes, starts
        )

    a = b = np.zeros(1, np.int32)
    for height in reversed(range(max(len(left), len(right)).bit_length())):
        (a_ones, a_zeros), (b_ones, b_zeros) = compute_common_bits(
            left, 1 << height
        ), compute_common_bits(right, 1 << height)
        a = (2 * a[:, None] + np.array([0, 0, 1, 1], np.int32)).ravel()
        b = (2 * b[:, None] + np.array([0, 1, 0, 1], np.int32)).ravel()
        in_bounds = (a < len(a_ones)) & (b < len(b_ones))
        a, b = a[in_bounds], b[in_bounds]
        conflict_bits = (a_ones[a] & b_zeros[b]) | (a_zeros[a] & b_ones[b])
        is_close = (np.bitwise_count(conflict_bits.view(np.uint64)) <= max_distance) & (
            conflict_bits & leading == 0
        )
        a, b = a[is_close], b[is_close]
    return a, b


def _reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to a star, with one edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(
        np.stack([src, dst])[:, src != dst], return_inverse=True
    )
    a, b = endpoints.reshape(2, -1)
    labels = np.arange(len(nodes))
    while (labels[a] != labels[b]).any():
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
        labels = labels[labels]
    is_non_root = nodes[labels] != nodes
    return nodes[is_non_root], nodes[labels[is_non_root]]
