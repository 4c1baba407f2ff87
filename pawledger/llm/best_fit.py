"""Best-fit-decreasing bin packing over a histogram of item sizes.

The best-fit bin for one item remains the best fit for the next item of the same size, as long as it
fits. Equal-sized items are therefore placed in runs, and the cost depends only on the number of
distinct sizes and bins.
"""

import random
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

CAPACITY_PRECISION = 2**16


class PlacementRun(NamedTuple):
    """Assigns items ``[first, end)`` of one size to consecutive bins starting at ``bin``, ``each`` per bin."""

    size: int
    first: int
    end: int
    bin: int
    each: int

    @property
    def next_bin(self) -> int:
        return self.bin + (self.end - self.first) // self.each


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class _OpenBins:
    """Open bins ordered by free space, stored in a treap (a search tree balanced by random priorities)."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._priority = random.Random(0).random

    def add(self, free_space: int, bin_id: int) -> None:
        left, right = _split(self._root, (free_space, bin_id))
        self._root = _join(
            _join(left, _Node((free_space, bin_id), self._priority())), right
        )

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as ``(free_space, bin_id)``, if any. Ties go to the lowest ID."""
        too_small, candidates = _split(self._root, (size, 0))
        best_fit = candidates
        while best_fit and best_fit.left:
            best_fit = best_fit.left
        if best_fit:
            _, candidates = _split(candidates, (best_fit.key[0], best_fit.key[1] + 1))
        self._root = _join(too_small, candidates)
        return best_fit.key if best_fit else None


def _split(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    """Split a treap into one with keys less than ``key`` and one with the remaining keys."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _join(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _join(left.right, right)
        return left
    right.left = _join(left, right.left)
    return right


def _generate_placements(
    counts: Mapping[int, int], capacity: int
) -> Iterator[PlacementRun]:
    open_bins, num_bins = _OpenBins(), 0
    for size, count in sorted(counts.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            free_space, bin_id = open_bins.take_tightest(size) or (capacity, num_bins)
            num_bins = max(num_bins, bin_id + 1)
            num_items = min(count - num_placed, max(1, free_space // size))
            if free_space > num_items * size:
                open_bins.add(free_space - num_items * size, bin_id)
            yield PlacementRun(
                size, num_placed, num_placed + num_items, bin_id, num_items
            )
            num_placed += num_items


def pack(counts: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Pack ``counts[size]`` items of each size. An item larger than ``capacity`` gets its own bin."""
    runs: list[PlacementRun] = []
    for run in _generate_placements(counts, capacity):
        if runs and (runs[-1].size, runs[-1].next_bin, runs[-1].each) == (
            run.size,
            run.bin,
            run.each,
        ):
            runs[-1] = runs[-1]._replace(end=run.end)
        else:
            runs.append(run)
    return runs


def find_min_capacity(counts: Mapping[int, int], num_bins: int) -> int:
    """Binary search for the approximate minimum capacity at which the items fit into ``num_bins`` bins."""
    low = 0
    high = max(1, sum(size * count for size, count in counts.items()))
    while high - low > max(1, high // CAPACITY_PRECISION):
        mid = (low + high) // 2
        if all(run.bin < num_bins for run in _generate_placements(counts, mid)):
            high = mid
        else:
            low = mid
    return high
