"""Public byte-level BPE vocabularies, loaded from a `.tiktoken` rank file on the driver."""

import base64
import os
import re
from pathlib import Path

import numpy as np
import regex
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that these vocabularies apply before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Tokenization is quadratic in the length of a word or whitespace run, so runs much longer than this are chunked.
_CHUNK_SIZE = 512
_LONG_RUN = re.compile(
    rf"(?<!\S)\S{{{16 * _CHUNK_SIZE}}}|(?<!\s)\s{{{16 * _CHUNK_SIZE}}}"
)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the token-to-id mapping from `path`, defaulting to `DEFAULT_FILE` in the `TOKENIZER_DIR` directory."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a vocabulary, or set TOKENIZER_DIR")
    lines = (
        Path(path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}")
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer, assigning the end-of-text token the id after the vocabulary's highest."""
    ranks = read_ranks(path)
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        "corpus",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def load_dictionary(path: str | None = None) -> frozenset[str]:
    """Return the vocabulary's word-initial tokens that consist of three or more ASCII letters, lowercased."""
    words = (token[1:] for token in read_ranks(path) if token.startswith(b" "))
    return frozenset(
        word.decode().lower() for word in words if len(word) >= 3 and word.isalpha()
    )


def encode_text(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """Encode a text without special tokens, in linear time even if it is a single very long word."""
    if len(text) < 16 * _CHUNK_SIZE or not _LONG_RUN.search(text):
        return tokenizer.encode_to_numpy(text, disallowed_special=())
    words = (match[0].encode() for match in regex.finditer(tokenizer._pat_str, text))
    return np.fromiter(
        (token for word in words for token in _encode_word_in_chunks(tokenizer, word)),
        np.uint32,
    )


def _encode_word_in_chunks(
    tokenizer: tiktoken.Encoding, word: bytes, chunk_size: int = _CHUNK_SIZE
) -> list[int]:
    """Encode a single word chunk by chunk.

    A token sequence is a word's BPE encoding if and only if every adjacent pair is the encoding of its own bytes (van
    Antwerpen and Neubeck, 2024). Where that fails at a chunk boundary, trailing tokens are moved into the next chunk
    and re-encoded until it holds.
    """
    encode_piece = tokenizer._encode_single_piece
    tokens = []
    for start in range(0, len(word), chunk_size):
        chunk_tokens = encode_piece(chunk := word[start : start + chunk_size])
        while (
            tokens
            and encode_piece(
                tokenizer.decode_bytes(boundary := [tokens[-1], chunk_tokens[0]])
            )
            != boundary
        ):
            chunk_tokens = encode_piece(
                chunk := tokenizer.decode_single_token_bytes(tokens.pop()) + chunk
            )
        tokens += chunk_tokens
    return tokens
