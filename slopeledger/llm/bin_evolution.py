"""Single-island grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to a bin id. Bin ids are contiguous and start at 0. Each
gene is a whole bin.
"""

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
_INJECTED_BINS = 12
_DISSOLVED_BINS = 4


class Island:
    """Evolves a population of packings for one set of items."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = bin_count_lower_bound(lengths, capacity)

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing with increasing sort noise."""
        empty_packing = np.full(len(self.lengths), _UNPLACED, np.int32)
        population = [self.best_fit(empty_packing)]
        while len(population) < size and not self.is_optimal(population[-1]):
            population.append(self.best_fit(empty_packing, 0.03 * len(population)))
        return population

    def evolve(
        self, population: list[np.ndarray], size: int, max_offspring: int
    ) -> list[np.ndarray]:
        """Breed up to ``max_offspring`` packings and return the ``size`` fittest, best first."""
        ranked = sorted(
            ((self.cost(p), p) for p in population), key=lambda pair: pair[0]
        )
        for _ in range(max_offspring):
            if self.is_optimal(ranked[0][1]):
                break
            receiver_idx, donor_idx = self.random.integers(
                len(ranked), size=(2, 2)
            ).min(axis=1)
            child = self.mutate(
                self.cross(ranked[receiver_idx][1], ranked[donor_idx][1])
            )
            cost = self.cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda pair: pair[0])
                del ranked[size:]
        return [packing for _, packing in ranked[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Score by bin count. Ties favor uneven loads, which are closer to eliminating a bin."""
        loads = self._fills(packing)
        return len(loads), -float(np.square(loads).sum())

    def is_optimal(self, packing: np.ndarray) -> bool:
        return bool(packing.max() < self.fewest_bins)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins, drop overlapping bins, and repack.

        Donor bins are sampled from those with the largest load gain over the receiver bins that
        currently hold their items.
        """
        donor_loads = self._fills(donor)
        receiver_loads = self._fills(receiver)
        gain = (
            donor_loads
            - np.bincount(donor, receiver_loads[receiver] * self.lengths) / donor_loads
        )
        ranked_bins = np.argsort(
            -np.where(donor_loads >= np.median(donor_loads), gain, -np.inf),
            kind="stable",
        )
        candidates = self.random.permutation(ranked_bins[: 4 * _INJECTED_BINS])
        is_injected = np.isin(donor, candidates[: max(1, len(candidates) // 4)])
        child = np.where(np.isin(receiver, receiver[is_injected]), _UNPLACED, receiver)
        child[is_injected] = len(receiver_loads) + donor[is_injected]
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, favoring emptier ones, and repack their items."""
        free_space = self.capacity - self._fills(packing)
        removed_bins = np.argsort(
            -(free_space + 1) * self.random.random(len(free_space))
        )[:_DISSOLVED_BINS]
        return self.best_fit(
            np.where(np.isin(packing, removed_bins), _UNPLACED, packing), 0.2
        )

    def best_fit(self, partial_packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin that can hold it."""
        is_placed = partial_packing != _UNPLACED
        loads = np.bincount(partial_packing[is_placed], self.lengths[is_placed]).astype(
            np.int64
        )
        packing = partial_packing.astype(np.int32)
        packing[is_placed] = (np.cumsum(loads > 0) - 1)[partial_packing[is_placed]]
        free_space = self.capacity - loads[loads > 0]
        num_bins = len(free_space)
        # Encode each open bin as (free space << 32 | bin id) so the list sorts by free space.
        open_bins = np.sort(
            (free_space << 32 | np.arange(num_bins))[free_space > 0]
        ).tolist()

        items = np.flatnonzero(~is_placed)
        priority = self.lengths[items] * (
            1 + noise * self.random.standard_normal(len(items))
        )
        items = items[np.argsort(-priority, kind="stable")]
        assigned_bins = []
        for shifted_length in (self.lengths[items].astype(np.int64) << 32).tolist():
            idx = bisect_left(open_bins, shifted_length)
            if idx == len(open_bins):
                open_bins.append(self.capacity << 32 | num_bins)
                num_bins += 1
            updated_bin = open_bins.pop(idx) - shifted_length
            assigned_bins.append(updated_bin & 0xFFFFFFFF)
            if updated_bin >> 32:
                insort(open_bins, updated_bin)
        packing[items] = assigned_bins
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
    sorted_lengths = np.sort(lengths).astype(np.int64)
    prefix_sums = np.concatenate([[0], np.cumsum(sorted_lengths)])
    thresholds = np.unique(np.append(sorted_lengths[2 * sorted_lengths <= capacity], 0))
    # For each threshold, items that leave less free space than the threshold need their own bin.
    lo = sorted_lengths.searchsorted(thresholds)
    hi = sorted_lengths.searchsorted(capacity - thresholds, "right")
    bounds = (
        len(sorted_lengths)
        - hi
        + (prefix_sums[hi] - prefix_sums[lo] + capacity - 1) // capacity
    )
    return int(max(bounds.max(), np.count_nonzero(2 * sorted_lengths > capacity)))
