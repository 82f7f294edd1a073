"""Tokenize batches of texts into words, represented as byte ranges and 64-bit hashes."""

import string

import numpy as np
import pyarrow as pa

from ordermart.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges, mix64

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A tokenized batch of texts, concatenated in `data` with newline separators.

    Word i is `data[starts[i]:ends[i]]`, and text j contains words `offsets[j]:offsets[j + 1]`.
    `lower` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: pa.BinaryArray,
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
    ):
        parts = texts.to_pylist()
        joined = b"\n".join([b"", *parts, b"\n" * 8])
        self.data = joined.lower() if lower else joined
        self.text_starts = (
            lengths_to_offsets(np.fromiter(map(len, parts), np.int64) + 1) + 1
        )
        in_word = np.frombuffer(
            joined.translate(bytes(code not in separators for code in range(256))), bool
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash each word, processing all its bytes in 8-byte blocks."""
        lengths = self.ends - self.starts
        hashes = (
            self._read(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = self._read(
            self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        )
        np.add.at(hashes, word_idx, mix64(blocks + mix64(block_offsets)))
        return mix64(hashes)

    def stems(self, length: int) -> np.ndarray:
        """Return the first `length` bytes (at most 8) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, length))

    def passages(self, start_idx: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return the text of each span, given its starting word index and length in words."""
        starts = self.starts[start_idx].tolist()
        ends = self.ends[start_idx + lengths - 1].tolist()
        return [self.data[start:end] for start, end in zip(starts, ends)]

    def _read(self, byte_offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        return uint64_view[byte_offsets] & _LOW_BYTES[np.minimum(lengths, 8)]


class SequenceHashes:
    """Polynomial rolling hash that uses prefix sums to hash any span of words in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * self._powers(int(GOLDEN_GAMMA))[:-1], out=self._sums[1:]
        )
        self._inverse_powers = self._powers(pow(int(GOLDEN_GAMMA), -1, 2**64))

    def of(self, start_idx: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        span_hashes = (
            self._sums[start_idx + lengths] - self._sums[start_idx]
        ) * self._inverse_powers[start_idx]
        return mix64(span_hashes).view(np.int64)

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self._sums), base, np.uint64))
