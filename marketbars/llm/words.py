"""Vectorized word splitting and hashing for blocks of texts. NumPy arrays avoid creating a Python object per word."""

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Byte translation tables that map every separator to a space.
# Words are delimited by ASCII whitespace, with case preserved:
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased:
ALPHANUMERIC_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()
# Spark regex that matches one word as defined by `ALPHANUMERIC_TABLE`.
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SPACE = 0x20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


class WordSpans:
    """Word boundaries for several texts concatenated in `data`.

    Word `i` is `data[start[i]:end[i]]` and belongs to text `owner[i]`. Text `t` begins at byte `offset[t]` and has
    `counts[t]` words.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.start = boundaries[0::2] + 1
        self.end = boundaries[1::2] + 1
        self.offset = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.counts = np.diff(np.searchsorted(self.start, self.offset))
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, deterministic across machines."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.end - self.start
        hashes = mix64(
            mix64(uint64_view[self.start] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view("u8")
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            lane = (
                uint64_view[self.start[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[remaining_bytes > 8]
        for word_index in pending.tolist():
            hashes[word_index] = xxh3_64_intdigest(
                self.data[self.start[word_index] : self.end[word_index]]
            )
        return hashes

    def ngrams(
        self, word_hashes: np.ndarray, lengths: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `(n, first word indices, hashes)` for each n-gram length, excluding n-grams that cross texts.

        `word_hashes` must hold a well-mixed 64-bit value per word.
        """
        rolling_hashes = word_hashes
        for n in range(1, min(max(lengths, default=0), len(word_hashes)) + 1):
            if n > 1:
                rolling_hashes = rolling_hashes[:-1] * _HASH_MULTIPLIER
                rolling_hashes += word_hashes[n - 1 :]
            if n in lengths:
                starts = np.flatnonzero(
                    self.owner[: len(rolling_hashes)] == self.owner[n - 1 :]
                )
                yield n, starts, rolling_hashes[starts]
