"""Check SimHash fingerprints and near-duplicate groups against brute-force implementations."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marketbars.llm import queries
from marketbars.llm.simhash import (
    _reduce_to_star_edges,
    drop_near_duplicates,
    group_fingerprints,
    with_fingerprints,
)
from marketbars.llm.tables import ROW_KEY
from tests.llm.support import collect_by_doc_id, make_corpus, prose
from tests.support import make_df, values


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_components(fingerprints, max_distance):
    unsigned = np.array(
        [fingerprint % 2**64 for fingerprint in fingerprints], np.uint64
    )
    adjacency = np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_fingerprints_match_reference_for_short_repetitive_and_non_ascii_texts(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\tTWO",
        "a b c d",
        "a b c a b c a b c d",
        "É é x \x1c y",
        prose(1, 3000),
    ]
    fingerprints = collect_by_doc_id(
        with_fingerprints(make_corpus(spark, texts)), "fingerprint"
    )
    assert [fingerprint % 2**64 for fingerprint in fingerprints] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("max_distance, leaf_size", [(2, 7), (3, 1024), (0, 16)])
def test_indexed_grouping_matches_brute_force_components(
    spark, max_distance, leaf_size
):
    rng = random.Random(max_distance)
    fingerprints = [
        0,
        -1,
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(150)),
    ]
    for _ in range(450):
        # Half of these cluster around a single fingerprint; the others form chains.
        base = fingerprints[4] if rng.random() < 0.5 else rng.choice(fingerprints)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        fingerprints.append(((base + 2**63) ^ flip_mask) - 2**63)
    rng.shuffle(fingerprints)
    rows = [
        (doc_id, doc_id, fingerprint) for doc_id, fingerprint in enumerate(fingerprints)
    ]
    df = make_df(spark, f"{ROW_KEY} bigint, doc_id bigint, fingerprint bigint", rows)
    groups = group_fingerprints(df, max_distance, leaf_size=leaf_size)
    assert collect_by_doc_id(groups, "component_id") == brute_force_components(
        fingerprints, max_distance
    )


def test_reduces_clique_to_star_edges():
    src, dst = _reduce_to_star_edges(*np.indices((50, 50)).reshape(2, -1))
    assert (src.tolist(), set(dst)) == (list(range(1, 50)), {0})


def test_deduplication_keeps_one_document_per_group(spark):
    long_text = prose(1, 5000)
    docs = make_corpus(
        spark,
        [
            prose(2),
            f"{long_text} more",
            long_text,
            long_text.upper().replace("É", "é").replace("Ü", "ü"),
            "",
            None,
        ],
    )
    assert values(drop_near_duplicates(docs)) == values(
        docs.filter("doc_id IN (0, 1, 4)")
    )


def test_job_matches_brute_force(spark, data_dir):
    fingerprints = list(
        map(
            plain_fingerprint,
            collect_by_doc_id(
                spark.read.parquet(f"{data_dir}/documents.parquet"), "text"
            ),
        )
    )
    expected = list(
        zip(
            (f"{fingerprint:016x}" for fingerprint in fingerprints),
            brute_force_components(fingerprints, 2),
        )
    )
    assert (
        collect_by_doc_id(
            queries.simhash_groups(spark, data_dir), "fingerprint", "component_id"
        )
        == expected
    )
