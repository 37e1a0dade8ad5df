"""Text batches stored as contiguous byte arrays, with 64-bit word and shingle hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from hourmill.llm.arrays import mix64, lengths_to_offsets, concat_ranges

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_WORD_BYTES = 64


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> Texts:
        """Create a view of an Arrow string or binary array, treating nulls as empty."""
        values = values.cast(pa.large_binary())
        if values.null_count:
            values = values.fill_null(b"")
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def sliding_int64_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the 8-byte window at each position as an integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=1)


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """The byte ranges and hashes of words. The words of text ``i`` start at ``offsets[i]``."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, word_mask: np.ndarray) -> Words:
        """Split each text into words, defined as maximal runs of bytes set in ``word_mask``."""
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        stops = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        hashes = _hash_ranges(texts.data, starts, stops - starts)
        return cls(starts, stops, hashes, np.searchsorted(starts, texts.offsets))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, in order, and per-text offsets.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        n_words = np.diff(self.offsets)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        shingle_hashes = mix64(self.hashes)
        for step in range(1, width):
            short_text_starts = self.offsets[:-1][(n_words > 0) & (n_words <= step)]
            short_text_hashes = shingle_hashes[short_text_starts]
            shingle_hashes[:-step] = mix64(shingle_hashes[:-step] + self.hashes[step:])
            shingle_hashes[short_text_starts] = short_text_hashes
        return shingle_hashes[
            concat_ranges(self.offsets[:-1], n_shingles)
        ], lengths_to_offsets(n_shingles)


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    blocks = sliding_int64_view(data)
    first_block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(mix64(first_block) + lengths.view(np.uint64))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            blocks[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + block)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
