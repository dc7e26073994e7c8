"""Test that sequence packing preserves all tokens, keeps padding low and selects sequence lengths by cost."""

from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from marketbars.llm import queries
from marketbars.llm.packing import best_fit_decreasing, pack_sequences, sequence_costs
from marketbars.llm.vocabulary import _encode_word_in_chunks, encode_text
from tests.llm.support import make_corpus, prose
from tests.support import make_df, values

# Size 10 has the lowest cost per token.
COSTS = {4: 6, 10: 11, 16: 20}


def test_assigns_item_to_fullest_bin_that_fits():
    assert best_fit_decreasing([7, 4, 4, 2], {10: 1}) == [(10, [0]), (10, [1, 2, 3])]


def test_bins_open_at_lowest_cost_per_token_and_shrink_to_fit():
    assert best_fit_decreasing([3, 13, 3, 8, 2], COSTS) == [
        (16, [1, 0]),
        (10, [3, 4]),
        (4, [2]),
    ]


@given(st.lists(st.integers(1, 16)))
def test_packing_matches_brute_force_reference(lengths):
    bins = []
    for length in sorted(lengths, reverse=True):
        if not any(size - sum(items) >= length for size, items in bins):
            bins.append((10 if length <= 10 else 16, []))
        candidates = [
            (size - sum(items), i)
            for i, (size, items) in enumerate(bins)
            if size - sum(items) >= length
        ]
        bins[min(candidates)[1]][1].append(length)
    expected = [
        (min(size for size in COSTS if size >= sum(items)), items) for _, items in bins
    ]
    assert [
        (size, [lengths[item] for item in items])
        for size, items in best_fit_decreasing(lengths, COSTS)
    ] == expected


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    texts = [prose(seed, seed) for seed in range(150)] + [
        None,
        "<|endoftext|>",
        prose(1, 5000),
        "電" * 9000 + "  \n x",
    ]
    costs = sequence_costs(128, 256, 1024)
    packed = pack_sequences(
        make_corpus(spark, texts), tokenizer, costs, group_bytes=30_000
    )
    rows, chunks = packed.collect(), defaultdict(dict)
    for row in rows:
        assert sum(row.lengths) == len(row.input_ids) == row.n_tokens
        assert row.capacity == min(size for size in costs if size >= row.n_tokens)
        tokens = iter(row.input_ids)
        for doc_id, start, length in zip(row.doc_ids, row.starts, row.lengths):
            chunks[doc_id][start] = [next(tokens) for _ in range(length)]
    reassembled = [
        [token for _, chunk in sorted(chunks[doc_id].items()) for token in chunk]
        for doc_id in range(len(texts))
    ]
    assert list(map(tokenizer.decode, reassembled)) == [
        f"{text or ''}<|endoftext|>" for text in texts
    ]
    assert [tokens[:-1] for tokens in reassembled] == [
        tokenizer.encode_ordinary(text or "") for text in texts
    ]
    assert all(
        start % 1024 == 0 for doc_chunks in chunks.values() for start in doc_chunks
    )
    assert (
        len({row.sequence_id for row in rows}) == len(rows)
        and len({row.sequence_id >> 32 for row in rows}) > 3
    )
    repacked = pack_sequences(
        make_corpus(spark, texts).repartition(3), tokenizer, costs, group_bytes=30_000
    )
    assert values(repacked) == sorted(map(tuple, rows))


def test_long_texts_without_spaces_match_unchunked_encoding(tokenizer):
    long_word = prose(2, 4000).replace(" ", "")
    for text in (
        "international\n" * 2000,
        f"It's {long_word}'s end.  \n",
        "7" * 9001 + " \n" * 5000 + "=" * 9000,
    ):
        assert encode_text(tokenizer, text).tolist() == tokenizer.encode_ordinary(text)


@given(
    st.lists(
        st.sampled_from(["inter", "nation", "al", "a", "aaaa", "é", "電"]), min_size=1
    ),
    st.integers(1, 9),
)
def test_word_encoding_is_independent_of_chunk_size(tokenizer, parts, chunk_size):
    assert _encode_word_in_chunks(
        tokenizer, "".join(parts).encode(), chunk_size
    ) == tokenizer.encode_ordinary("".join(parts))


def test_packing_preserves_string_doc_ids(spark, tokenizer):
    docs = make_df(
        spark, "doc_id string, text string", [("page/b", "two words"), ("page/a", None)]
    )
    assert values(pack_sequences(docs, tokenizer, {8: 1}), "doc_ids", "lengths") == [
        (["page/b", "page/a"], [3, 1])
    ]


def test_packed_sequences_have_under_one_percent_padding(spark, data_dir):
    checks = "sum(n_tokens) / sum(capacity) > 0.99", "count(DISTINCT capacity) > 2"
    assert values(queries.packed_sequences(spark, data_dir), *checks) == [(True, True)]
