"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Genes represent bins rather than items. Crossover injects well-filled bins from one parent into the
other, removes the existing bins that contain duplicates, and reinserts displaced items by best fit.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_INJECTED_BINS = 6
_DISSOLVED_BINS = 8


class Packing(NamedTuple):
    """Each item's bin and each bin's fill level. Bins are zero-indexed and never empty."""

    bins: np.ndarray
    fills: np.ndarray

    @property
    def cost(self) -> tuple[int, int]:
        """Sort key that prefers fewer bins, then uneven fills, which are closer to freeing a bin."""
        return len(self.fills), -int(self.fills @ self.fills)


class Island:
    """Evolves a population of packings of the same items. `lengths` must be sorted descending."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Iterable[int]):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(list(seed))
        self._fewest_bins = max(
            -(-self._lengths.sum() // capacity), (2 * lengths > capacity).sum()
        )

    def packing(self, bins: np.ndarray) -> Packing:
        """Build a packing from bin assignments, renumbering the bins consecutively."""
        fills = np.bincount(bins, self._lengths).astype(np.int64)
        return Packing((np.cumsum(fills > 0) - 1)[bins], fills[fills > 0])

    def founders(self, count: int) -> list[Packing]:
        """Build the initial population: best-fit decreasing, then best fit in perturbed orders."""
        unassigned = np.full(len(self._lengths), -1)
        population = [self.best_fit(unassigned)]
        while len(population) < count and not self._is_perfect(population[0]):
            perturbed = self._lengths * self._random.uniform(0.9, 1.1, len(unassigned))
            population.append(self.best_fit(unassigned, np.argsort(-perturbed)))
        return population

    def evolve(
        self, population: list[Packing], size: int, max_offspring: int
    ) -> list[Packing]:
        """Generate up to `max_offspring` children and return the top `size` packings, best first."""
        by_cost = {
            p.cost: p for p in sorted(population, key=lambda p: p.bins.tobytes())
        }
        for _ in range(max_offspring):
            costs = sorted(by_cost)[:size]
            by_cost = {cost: by_cost[cost] for cost in costs}
            if self._is_perfect(by_cost[costs[0]]):
                break
            recipient, donor = (
                by_cost[costs[i]] for i in sorted(self._random.choice(len(costs), 2))
            )
            child = self.mutate(self.crossover(recipient, donor))
            by_cost[child.cost] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def crossover(self, recipient: Packing, donor: Packing) -> Packing:
        """Inject donor bins into the recipient, favoring those that move items to fuller bins."""
        gains = np.maximum(donor.fills[donor.bins] - recipient.fills[recipient.bins], 0)
        is_injected = _items_in_bins_mask(
            donor, donor.bins[self._draw(gains, _INJECTED_BINS)]
        )
        is_displaced = _items_in_bins_mask(recipient, recipient.bins[is_injected])
        retained_bins = np.where(is_displaced, -1, recipient.bins)
        return self.best_fit(
            np.where(is_injected, len(recipient.fills) + donor.bins, retained_bins)
        )

    def mutate(self, parent: Packing) -> Packing:
        """Tightly repack a few bins, mostly underfilled ones. Keep the parent if it costs less."""
        underfilled_bins = self._draw(self._capacity - parent.fills, _DISSOLVED_BINS)
        sampled_bins = self._random.choice(parent.bins, _DISSOLVED_BINS // 2)
        unassigned = np.flatnonzero(
            _items_in_bins_mask(
                parent, np.concatenate([underfilled_bins, sampled_bins])
            )
        ).tolist()
        bins = parent.bins.copy()
        next_bin = len(parent.fills)
        while unassigned:
            selected = self._fullest_bin(unassigned)
            bins[selected], next_bin = next_bin, next_bin + 1
            unassigned = [item for item in unassigned if item not in selected]
        return min(self.packing(bins), parent, key=lambda p: p.cost)

    def best_fit(self, bins: np.ndarray, order: np.ndarray | None = None) -> Packing:
        """Put each unassigned item (bin -1) in the tightest bin it fits, longest first by default."""
        order = np.flatnonzero(bins < 0) if order is None else order
        residuals = self._capacity - np.bincount(bins + 1, self._lengths)[1:].astype(
            np.int64
        )
        lengths = self._lengths[order].tolist()
        next_bin = len(residuals)
        usable_bins = np.flatnonzero(residuals >= min(lengths, default=self._capacity))
        open_bins = sorted(zip(residuals[usable_bins].tolist(), usable_bins.tolist()))
        assignments = []
        for length in lengths:
            if (i := bisect_left(open_bins, (length,))) < len(open_bins):
                residual, bin_id = open_bins.pop(i)
            else:
                residual = self._capacity
                bin_id = next_bin
                next_bin = next_bin + 1
            insort(open_bins, (residual - length, bin_id))
            assignments.append(bin_id)
        bins = bins.copy()
        bins[order] = assignments
        return self.packing(bins)

    def _is_perfect(self, packing: Packing) -> bool:
        return len(packing.fills) <= self._fewest_bins

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        """Sample indices by weight, with replacement. The result is empty if all weights are 0."""
        cum_weights = np.cumsum(weights)
        samples = (
            self._random.integers(cum_weights[-1], size=count)
            if cum_weights[-1]
            else []
        )
        return np.searchsorted(cum_weights, samples, side="right")

    def _fullest_bin(self, items: list[int]) -> list[int]:
        """Return the first item and the subset that best fills its bin, preferring earlier items."""
        first_length, *lengths = self._lengths[items].tolist()
        capacity_mask = (2 << self._capacity - first_length) - 1
        # Bit s of sums[i] is set if a subset of the first i remaining items sums to s.
        sums = [1]
        for length in lengths:
            sums.append((sums[-1] | sums[-1] << length) & capacity_mask)
        selected = [items[0]]
        target_sum = sums[-1].bit_length() - 1
        for i in reversed(range(len(lengths))):
            if not sums[i] >> target_sum & 1:
                selected.append(items[i + 1])
                target_sum -= lengths[i]
        return selected


def _items_in_bins_mask(packing: Packing, bins: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the items assigned to any of the given bins."""
    is_selected = np.zeros(len(packing.fills), bool)
    is_selected[bins] = True
    return is_selected[packing.bins]
