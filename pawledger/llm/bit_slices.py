"""Arithmetic on bit-sliced integers (Rinfret, O'Neil and O'Neil, 2001).

A bit-sliced column is a list of bitmaps over the rows, one per bit position, least significant
first. A single 64-bit operation therefore processes 64 rows. Bitmaps may have leading axes, so that
many columns can be added at once.
"""

from itertools import zip_longest

import numpy as np

Slices = list[np.ndarray]

# Subset sums are precomputed for each group of this many attributes and shared by all queries.
ATTRIBUTE_GROUP_SIZE = 4


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags along the last axis into 64-bit words."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def to_flags(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def to_slices(values: np.ndarray) -> Slices:
    """Convert unsigned values along the last axis to bit slices."""
    num_bits = max(1, int(values.max(initial=0)).bit_length())
    return [
        to_bitmaps(values >> np.uint64(bit) & np.uint64(1)) for bit in range(num_bits)
    ]


def add(left: Slices, right: Slices) -> Slices:
    """Add two bit-sliced columns using a ripple-carry adder."""
    total, carry = [], np.uint64(0)
    for a, b in zip_longest(left, right, fillvalue=np.uint64(0)):
        half_sum = a ^ b
        total.append(half_sum ^ carry)
        carry = (a & b) | (half_sum & carry)
    return [*total, carry] if carry.any() else total


def subset_sums(attributes: Slices) -> Slices:
    """Sum every subset of each attribute group, mapping shape (attribute, word) to (group, subset, word)."""
    groups = [
        bitmap.reshape(-1, ATTRIBUTE_GROUP_SIZE, bitmap.shape[-1])
        for bitmap in attributes
    ]
    sums: Slices = []
    for member in range(ATTRIBUTE_GROUP_SIZE):
        in_subset = (
            np.arange(2**ATTRIBUTE_GROUP_SIZE, dtype=np.uint64) >> np.uint64(member)
            & np.uint64(1)
        )[:, None]
        sums = add(sums, [bitmap[:, member, None] * in_subset for bitmap in groups])
    return sums


def weighted_sums(sums: Slices, weights: np.ndarray) -> tuple[Slices, int]:
    """Return the weighted attribute sum for each row of ``weights``, and a constant offset to subtract from all.

    Each bit of the weights selects a subset of the attributes, whose sum is shifted to that bit
    position. The sign bit has negative weight, so its sum is complemented.
    """
    sign_bit = int(max(weights.max(), ~weights.min(), 0)).bit_length()
    group_ids = np.arange(weights.shape[1] // ATTRIBUTE_GROUP_SIZE)[:, None]
    total: Slices = []
    for bit in range(sign_bit + 1):
        subsets = (
            (weights >> bit & 1).reshape(len(weights), -1, ATTRIBUTE_GROUP_SIZE)
            << np.arange(ATTRIBUTE_GROUP_SIZE)
        ).sum(axis=2)
        partial_sum = _sum_first_axis(
            [bitmaps[group_ids, subsets.T] for bitmaps in sums]
        )
        total = total[:bit] + add(
            total[bit:],
            partial_sum if bit < sign_bit else [~bitmap for bitmap in partial_sum],
        )
    return total, (2 ** len(partial_sum) - 1) << sign_bit


def _sum_first_axis(columns: Slices) -> Slices:
    while len(columns[0]) > 1:
        if len(columns[0]) % 2:
            columns = [
                np.concatenate((bitmap, np.zeros_like(bitmap[:1])))
                for bitmap in columns
            ]
        half = len(columns[0]) // 2
        columns = add(
            [bitmap[:half] for bitmap in columns], [bitmap[half:] for bitmap in columns]
        )
    return [bitmap[0] for bitmap in columns]


def top_k_rows(
    scores: Slices, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's top ``k`` candidates. Ties go to the earlier row.

    Slices are scanned from the most significant bit. Tied rows with the bit set are all selected,
    unless that would exceed ``k``, in which case only those rows remain tied.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for bitmap in reversed(scores):
        tentative = selected | (tied & bitmap)
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, bitmap, ~bitmap)
    remaining_slots = k - np.bitwise_count(selected).sum(
        axis=1, keepdims=True, dtype=np.int32
    )
    is_tied = to_flags(tied)
    return np.nonzero(
        to_flags(selected)
        | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )


def values_at(
    scores: Slices, query_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return the scores at the given (query, row) positions as arbitrary-precision integers."""
    word_index = row_indices >> 6
    bit_offset = (row_indices & 63).astype(np.uint64)
    bits = np.array(
        [
            bitmap[query_indices, word_index] >> bit_offset & np.uint64(1)
            for bitmap in scores
        ],
        np.uint8,
    )
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    return np.array(
        [int.from_bytes(value.tobytes(), "little") for value in packed], object
    )
