"""Tokenize a batch of texts into words and hash them using vectorized byte operations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
# The odd number nearest to 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each size in ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Words:
    """A tokenized batch of texts, with A-Z lowercased by default. ``separators`` must be ASCII and include a space.

    Attributes:
        joined: All words concatenated, each followed by one space.
        starts, ends: The byte offsets of each word in ``joined``.
        counts, firsts: Each text's word count and the index of its first word.
        owners: The index of the text that each word belongs to.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = True
    ) -> None:
        raw = texts.cast(pa.large_binary()).to_pylist()
        translation = bytes.maketrans(separators, b" " * len(separators))
        translation = translation.lower() if fold_case else translation
        self._bytes = np.frombuffer(
            b" ".join([b"", *raw, b""]).translate(translation), np.uint8
        )
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in raw)])
        keep_mask = self._bytes != ord(" ")
        word_bounds = np.flatnonzero(keep_mask[1:] != keep_mask[:-1]) + 1
        self._origins = word_bounds[::2]
        lengths = word_bounds[1::2] - word_bounds[::2]
        keep_mask[word_bounds[1::2]] = True
        self.joined = self._bytes[keep_mask].tobytes()
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        text_bounds = np.searchsorted(self._origins, self._text_starts)
        self.counts = np.diff(text_bounds)
        self.firsts = text_bounds[:-1]
        self.owners = np.repeat(np.arange(len(raw)), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        offsets = concat_ranges(n_chunks) << 3
        uint64_view = np.ndarray(
            len(self.joined), "<u8", self.joined + bytes(8), strides=(1,)
        )
        excess_bits = np.maximum(offsets + 8 - np.repeat(lengths, n_chunks), 0) << 3
        values = uint64_view[
            np.repeat(self.starts, n_chunks) + offsets
        ] << excess_bits.view(np.uint64)
        sums = np.add.reduceat(
            mix64(values + offsets.view(np.uint64) * GOLDEN_GAMMA),
            np.cumsum(n_chunks) - n_chunks,
        )
        return sums + lengths.view(np.uint64) * GOLDEN_GAMMA

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as small integer ids. Only identical words share an id."""
        buffers = [
            None,
            pa.py_buffer(np.append(self.starts, len(self.joined))),
            pa.py_buffer(self.joined),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)
        return words.dictionary_encode().indices.to_numpy()

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's first and last word index. Shorter texts yield one window; empty texts yield none."""
        sizes = np.minimum(self.counts, n)
        n_windows = np.where(self.counts > 0, self.counts - sizes + 1, 0)
        first = np.repeat(self.firsts, n_windows) + concat_ranges(n_windows)
        return first, first + np.repeat(sizes, n_windows) - 1

    def code_points(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans to zero-based, end-exclusive code point offsets in their source texts."""
        continuations = np.flatnonzero(self._bytes & 0xC0 == 0x80)
        ends = self._origins[last] + self.ends[last] - self.starts[last]
        offsets = np.stack(
            [self._text_starts[self.owners[first]], self._origins[first], ends]
        )
        base, start, end = offsets - np.searchsorted(continuations, offsets)
        return start - base, end - base
