"""Word shingle sets, and the MinHash keys and bitmap sketches used for near-duplicate detection."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pawledger.llm.words import HASH_MULTIPLIER, counts_to_bounds, mix_hash, split_words

BITS_PER_SHINGLE = 2
WORDS_PER_BATCH = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``. A pair
    exactly at the threshold shares no LSH key with probability at most ``miss_rate``, which falls
    steeply for more similar pairs. A key consists of two halves of ``half_key_hashes`` MinHashes each.
    """

    percent: int = 80
    shingle_words: int = 5
    half_key_hashes: int = 3
    miss_rate: float = 2e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    @property
    def collection_size(self) -> int:
        """The number of half keys in each of the two collections; the number of LSH tables is its square."""
        p_mismatch = 1 - (self.percent / 100) ** self.half_key_hashes
        return math.ceil(math.log(self.miss_rate / 2, p_mismatch)) if p_mismatch else 1

    def allows(self, diff_sizes: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        """Return whether set pairs meet the threshold, given their symmetric difference sizes and summed sizes."""
        return 100 * (total_sizes - diff_sizes) >= self.percent * (
            total_sizes + diff_sizes
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Fewer than ``width`` words form one shingle."""
    words = split_words(texts)
    pad_offsets = (width - 1) * np.arange(len(texts) + 1)
    padded = np.zeros(len(words.hashes) + pad_offsets[-1] + width, np.uint64)
    padded[np.arange(len(words.hashes)) + pad_offsets[words.owners]] = words.hashes

    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes += padded[offset : offset - width]
    rolling_hashes = mix_hash(rolling_hashes)

    sets = []
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    for start, count in zip((words.bounds + pad_offsets).tolist(), counts.tolist()):
        sorted_hashes = np.sort(rolling_hashes[start : start + count])
        sets.append(
            np.concatenate(
                (
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                )
            )
        )
    return sets


def compute_half_keys(sets: list[np.ndarray], config: SimilarityConfig) -> np.ndarray:
    """Return each set's MinHash half keys: those of the first collection, followed by those of the second."""
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = counts_to_bounds(sizes[sizes > 0])[:-1]
    shape = (2 * config.collection_size, config.half_key_hashes)
    multipliers = np.random.RandomState(config.seed).randint(
        0, 2**32, shape, np.uint32
    ) | np.uint32(1)

    keys = np.zeros((len(sets), len(multipliers)), np.uint64)
    for key_index, key_multipliers in enumerate(multipliers):
        key = np.full(len(starts), key_index << 32, np.uint64)
        for multiplier in key_multipliers:
            key = mix_hash(key + np.minimum.reduceat(hashes * multiplier, starts))
        keys[sizes > 0, key_index] = key
    return keys.view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit (Sandes, Teodoro and Melo, 2017).

    Hamming distance is a lower bound on the size of the sets' symmetric difference, so bitmaps prune pairs
    with no false negatives. The length is a power of two, so a longer bitmap can be XOR-folded to a shorter one.
    """
    num_bits = 1 << max(6, (BITS_PER_SHINGLE * len(shingles)).bit_length())
    flip_counts = np.bincount(
        shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def difference_lower_bounds(sizes: np.ndarray, bitmaps: list[np.ndarray]) -> np.ndarray:
    """Return a matrix of lower bounds on pairwise symmetric difference sizes. Sets must be sorted by size."""
    distances = np.zeros((len(sizes), len(sizes)), np.int64)
    widths = [len(bitmap) for bitmap in bitmaps]
    for start, end in pairwise(
        [*map(widths.index, dict.fromkeys(widths)), len(widths)]
    ):
        folded_longer = (
            np.bitwise_xor.reduce(bitmap.reshape(-1, widths[start]))
            for bitmap in bitmaps[end:]
        )
        folded = np.array([*bitmaps[start:end], *folded_longer]).T.copy()
        for word_offset in range(0, len(folded), WORDS_PER_BATCH):
            batch = folded[word_offset : word_offset + WORDS_PER_BATCH]
            popcounts = np.bitwise_count(
                batch[:, : end - start, None] ^ batch[:, None, :]
            )
            distances[start:end, start:] += popcounts.sum(axis=0, dtype=np.uint16)
    return np.maximum(
        np.maximum(distances, distances.T), np.abs(sizes[:, None] - sizes)
    )
