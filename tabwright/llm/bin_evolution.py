"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996), where each gene is a whole bin."""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

POPULATION_SIZE = 4
INJECTED_BINS = 3
ELIMINATED_BINS = 2


class Packing(NamedTuple):
    """A candidate solution: each item's bin assignment and each bin's load. No bin is empty."""

    bin_of: np.ndarray
    loads: np.ndarray

    @property
    def cost(self) -> tuple[int, int]:
        """Sort key that prefers fewer bins, then uneven loads, which are closer to eliminating a bin."""
        return len(self.loads), -int(self.loads @ self.loads)


class Island:
    """A population of packings of the same items, sorted by ascending cost."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self.sizes = sizes
        self.capacity = capacity
        self.random = rng
        self.population: list[Packing] = []

    def found(self, noise_scale: float) -> None:
        """Seed a best-fit decreasing packing, sorting by size plus random noise of up to ``noise_scale * capacity``."""
        noisy_sizes = self.sizes + noise_scale * self.capacity * self.random.random(
            len(self.sizes)
        )
        order = np.argsort(-noisy_sizes, kind="stable")
        self.admit(
            self._best_fit(np.full(len(self.sizes), -1), np.zeros(0, np.int64), order)
        )

    def admit(self, assignments: np.ndarray) -> None:
        """Add a packing and keep the fittest members. It replaces any member of equal cost to preserve diversity."""
        loads = np.bincount(assignments, self.sizes).astype(np.int64)
        packing = Packing((np.cumsum(loads > 0) - 1)[assignments], loads[loads > 0])
        by_cost = {member.cost: member for member in [*self.population, packing]}
        self.population = [by_cost[cost] for cost in sorted(by_cost)[:POPULATION_SIZE]]

    def evolve(self, n_children: int) -> None:
        """Generate offspring one at a time, stopping early if the best packing reaches the lower bound on bin count."""
        lower_bound = max(
            -(-self.sizes.sum() // self.capacity),
            np.count_nonzero(2 * self.sizes > self.capacity),
        )
        for _ in range(n_children):
            if len(self.population[0].loads) == lower_bound:
                return
            receiver_idx, donor_idx = np.sort(
                self.random.integers(len(self.population), size=2)
            )
            self.admit(
                self.crossover(
                    self.population[receiver_idx], self.population[donor_idx]
                )
            )

    def crossover(self, receiver: Packing, donor: Packing) -> np.ndarray:
        """Inject well-filled donor bins, remove the receiver bins containing their items, and repack displaced items.

        Donor bins are sampled by load gain over the receiver. As a mutation, a few underfilled bins are also removed.
        """
        gain = donor.loads[donor.bin_of] - receiver.loads[receiver.bin_of]
        is_injected_bin = np.zeros(len(donor.loads), bool)
        is_injected_bin[donor.bin_of[self._draw(gain, INJECTED_BINS)]] = True
        is_injected_item = is_injected_bin[donor.bin_of]
        is_removed_bin = np.zeros(len(receiver.loads), bool)
        is_removed_bin[receiver.bin_of[is_injected_item]] = True
        is_removed_bin[self._draw(self.capacity - receiver.loads, ELIMINATED_BINS)] = (
            True
        )

        child = np.where(is_removed_bin[receiver.bin_of], -1, receiver.bin_of)
        child[is_injected_item] = (
            len(receiver.loads)
            + (np.cumsum(is_injected_bin) - 1)[donor.bin_of[is_injected_item]]
        )
        loads = np.bincount(child + 1, self.sizes, minlength=1)[1:].astype(np.int64)
        displaced = [
            self._trade_down(child, loads, item) for item in np.flatnonzero(child < 0)
        ]
        return self._best_fit(
            child,
            loads,
            np.array(sorted(displaced, key=lambda item: -self.sizes[item]), np.int64),
        )

    def _draw(self, weights: np.ndarray, n: int) -> np.ndarray:
        """Sample ``n`` indices with replacement, proportional to positive weights. Empty if no weight is positive."""
        cum_weights = np.cumsum(np.maximum(weights, 0))
        return np.searchsorted(
            cum_weights,
            self.random.random(n if cum_weights[-1] else 0) * cum_weights[-1],
            "right",
        )

    def _trade_down(self, assignments: np.ndarray, loads: np.ndarray, item: int) -> int:
        """Repeatedly swap a displaced item for a smaller one where capacity allows. Return the item left unassigned."""
        while True:
            gain = self.sizes[item] - self.sizes
            gain[gain > np.append(self.capacity - loads, 0)[assignments]] = 0
            swap_item = gain.argmax()
            if gain[swap_item] <= 0:
                return item
            loads[assignments[swap_item]] += gain[swap_item]
            assignments[item], assignments[swap_item], item = (
                assignments[swap_item],
                -1,
                swap_item,
            )

    def _best_fit(
        self, assignments: np.ndarray, loads: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, opening a new bin if there is none."""
        open_bins = np.flatnonzero(
            self.capacity - loads >= self.sizes[items].min(initial=self.capacity)
        )
        bins_by_space = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        n_bins = len(loads)
        for item, size in zip(items.tolist(), self.sizes[items].tolist()):
            idx = bisect_left(bins_by_space, (size,))
            free_space, bin_id = (
                bins_by_space.pop(idx)
                if idx < len(bins_by_space)
                else (self.capacity, n_bins)
            )
            assignments[item], n_bins = bin_id, max(n_bins, bin_id + 1)
            if free_space > size:
                insort(bins_by_space, (free_space - size, bin_id))
        return assignments
