"""Vectorized tokenization of text batches into offset and hash arrays, with no per-word objects."""

from __future__ import annotations

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps ``members`` to 1 and all other bytes to 0."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


SPACE_BYTES = string.whitespace.encode()
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
NOT_SPACE = byte_class(set(range(256)) - set(SPACE_BYTES))
_CONTINUATION = byte_class(CONTINUATION_BYTES)
_ALPHANUMERIC = byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 256)]
)


class WordOffsets:
    """UTF-8 byte offsets of the words in a batch of non-null ``texts``.

    ``raw`` holds the texts, each followed by a line feed. Word ``i`` is
    ``raw[starts[i]:ends[i]]`` and belongs to text ``rows[i]``; text ``r`` has ``counts[r]`` words.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = NOT_SPACE) -> None:
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n"
        )
        self.raw, self.text_starts = strings_to_bytes(terminated_texts)
        boundaries = np.flatnonzero(np.diff(self.mask(word_byte_table), prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    @classmethod
    def folded(cls, texts: pa.Array) -> WordOffsets:
        """Tokenize ``texts`` into lowercase alphanumeric words, preserving code point offsets."""
        cleaned_texts = pc.replace_substring_regex(
            texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
        )
        return cls(pc.utf8_lower(cleaned_texts), _ALPHANUMERIC)

    def mask(self, byte_table: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(byte_table), bool)

    def count_bytes(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to the given byte class."""
        return np.add.reduceat(
            self.mask(byte_table), self.text_starts[:-1], dtype=np.int64
        )

    def per_text(self, rows: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text index in ``rows``."""
        return np.bincount(rows, minlength=len(self.counts))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, optionally truncated to ``max_bytes``."""
        ends = (
            self.ends
            if max_bytes is None
            else np.minimum(self.ends, self.starts + max_bytes)
        )
        return hash_ranges(self.raw, self.starts, ends)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` words within one text."""
        count = max(len(hashes) - width + 1, 0)
        ngram_hashes = hashes[:count]
        for offset in range(1, width):
            ngram_hashes = (
                ngram_hashes * _GOLDEN_GAMMA + hashes[offset : offset + count]
            )
        starts = np.flatnonzero(self.rows[:count] == self.rows[width - 1 :])
        return starts, mix64(ngram_hashes[starts])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and word count of each line that contains a word."""
        ends = np.flatnonzero(np.frombuffer(self.raw, np.uint8) == ord("\n"))
        starts = np.concatenate([[0], ends + 1])[:-1]
        counts = np.diff(np.searchsorted(self.starts, ends), prepend=0)
        return starts[counts > 0], ends[counts > 0], counts[counts > 0]

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.raw))
        return bytes_to_strings(self.raw, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def code_points(self, byte_offsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``raw`` to code point offsets within their texts."""
        continuations = np.flatnonzero(self.mask(_CONTINUATION))
        starts = self.text_starts[rows]
        counts = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
            continuations, starts
        )
        return byte_offsets - starts - counts


def strings_to_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of an Arrow string array and its string boundary offsets."""
    _, buf, data = strings.buffers()
    offsets = np.frombuffer(buf, np.int32, len(strings) + 1, 4 * strings.offset).astype(
        np.int64
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def bytes_to_strings(raw: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of :func:`strings_to_bytes`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(raw)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_with_tags(hashes: np.ndarray, tags: np.ndarray | int) -> np.ndarray:
    """Combine ``hashes`` with small integer ``tags`` into one hash per ``(hash, tag)`` pair."""
    return hashes + np.atleast_1d(tags).astype(np.uint64) * _GOLDEN_GAMMA


def hash_ranges(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each arbitrary-length range of ``raw``, read in 8-byte blocks."""
    blocks = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = hash_with_tags(
        mix64(blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)]), lengths
    )

    long_idx = np.flatnonzero(lengths > 8)
    counts = (lengths[long_idx] - 1) // 8
    block_idx = concat_aranges(counts) + 1
    offsets = np.repeat(starts[long_idx], counts) + 8 * block_idx
    tail = (
        blocks[offsets]
        & _LOW_BYTES[np.minimum(np.repeat(ends[long_idx], counts) - offsets, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(hash_with_tags(tail, block_idx)), np.cumsum(counts) - counts
    )
    return hashes


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def window_coverage_mask(starts: np.ndarray, width: int, word_count: int) -> np.ndarray:
    """Return a mask of the words covered by the ``width``-word windows beginning at ``starts``."""
    mask = np.zeros(word_count, bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


def find_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ascending ``sorted_values``, or -1 if not found."""
    if not len(sorted_values):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)
