"""Vectorized tokenization and word hashing for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Sized so that a slice and its derived arrays fit in the CPU cache.
SLICE_BYTES = 2**20

# ``bytes.translate`` tables that lowercase ASCII letters and map every separator to a space.
WHITESPACE_SEPARATORS = bytes(
    SPACE if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
PUNCTUATION_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

_LEADING_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Words of a batch of texts as flat arrays. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_bounds(word_values)[self.bounds])


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE_SEPARATORS
) -> TokenizedTexts:
    """Tokenize ``texts`` and compute a 64-bit hash per word. Null texts yield no words."""
    empty = pa.scalar("", pa.large_string())
    space = pa.scalar(" ", pa.large_string())
    padded = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_string()).fill_null(""), space
    )
    offsets = counts_to_bounds(pc.binary_length(padded).to_numpy())
    data = (
        padded.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b""
    ) + b" " * 8
    normalized = data.translate(separators)

    in_word = np.frombuffer(normalized, np.uint8) != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    return TokenizedTexts(
        data,
        starts,
        lengths,
        _hash_spans(normalized, starts, lengths),
        np.searchsorted(starts, offsets),
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte chunks: the first chunk of every span, then the remaining chunks of longer spans."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunk(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        content_hash = mix_hash(
            uint64_view[start] & _LEADING_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix_hash(content_hash + remaining_bytes.view(np.uint64))

    hashes = hash_chunk(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * (positions_within_runs(extra_chunk_counts) + 1)
    np.add.at(
        hashes,
        span_indices,
        hash_chunk(
            starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
        ),
    )
    return hashes


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects all output bits."""
    values = values ^ (values >> np.uint64(32))
    for shift in (29, 32):
        values *= HASH_MULTIPLIER
        values ^= values >> np.uint64(shift)
    return values


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return the concatenated ranges ``0 .. count - 1`` for each count."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of whole texts, grouped by the ``SLICE_BYTES`` range they start in."""
    # The fixed per-row overhead limits the slice length even when the texts are empty.
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 256
    slice_starts = np.flatnonzero(
        np.diff(counts_to_bounds(sizes)[:-1] // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])
