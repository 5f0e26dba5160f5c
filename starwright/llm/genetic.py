"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array of bin indices, one per item, with bins numbered consecutively from 0. Crossover operates on
whole bins because fitness depends on how full the bins are, not on where an individual item is placed.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

INJECTED_BINS = 8
DISSOLVED_BINS = 4

_DISPLACED = -1


@dataclass
class Island:
    """Genetic operators for one island, with its own random generator. ``lengths`` is in descending order."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing, self.lengths).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key preferring fewer bins, then uneven loads, as a near-empty bin is easier to eliminate."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus variants with a slightly perturbed item order."""
        noise = self.random.uniform(0.9, 1.1, (population_size, len(self.lengths)))
        noise[0] = 1
        empty_packing = np.full(len(self.lengths), _DISPLACED)
        return [
            self.best_fit(empty_packing, order)
            for order in np.argsort(-self.lengths * noise, kind="stable")
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, max_offspring: int
    ) -> list[np.ndarray]:
        """Evolve and return the top ``population_size`` packings, best first. Stop early at the bin lower bound."""
        min_bins = -(-int(self.lengths.sum()) // self.capacity)
        # Deduplicate by cost to preserve diversity; otherwise copies of the best packing would dominate.
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(max_offspring):
            best_costs = sorted(by_cost)[:population_size]
            if best_costs[0][0] == min_bins:
                break
            recipient_rank, donor_rank = np.sort(
                self.random.integers(len(best_costs), size=2)
            )
            child = self.cross(
                by_cost[best_costs[recipient_rank]], by_cost[best_costs[donor_rank]]
            )
            by_cost = {cost: by_cost[cost] for cost in best_costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove recipient bins that share items with them, and repack displaced items.

        As a mutation, also remove the recipient's least-loaded bins and an equal number of random bins.
        """
        recipient_loads = self.loads(recipient)
        donor_loads = self.loads(donor)
        candidate_bins = np.flatnonzero(donor_loads >= np.median(donor_loads))
        is_injected = np.isin(
            donor,
            self.random.choice(
                candidate_bins, self.random.integers(1, INJECTED_BINS + 1)
            ),
        )
        emptiest = np.argsort(recipient_loads, kind="stable")[
            : self.random.integers(DISSOLVED_BINS + 1)
        ]
        removed_bins = np.concatenate(
            [
                recipient[is_injected],
                emptiest,
                self.random.choice(len(recipient_loads), len(emptiest)),
            ]
        )
        child = np.where(np.isin(recipient, removed_bins), _DISPLACED, recipient)
        child[is_injected] = len(recipient_loads) + donor[is_injected]
        displaced = np.flatnonzero(child == _DISPLACED)
        noise = self.random.uniform(1, 1 + self.random.random(), len(displaced))
        return self.best_fit(
            child, displaced[np.argsort(-self.lengths[displaced] * noise)]
        )

    def best_fit(self, packing: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Assign each displaced item, in the given order, to the bin where it leaves the least remaining capacity."""
        packing, is_assigned = packing.copy(), packing != _DISPLACED
        loads = np.bincount(packing[is_assigned], self.lengths[is_assigned]).astype(
            np.int64
        )
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        num_bins = len(loads)
        stride = len(loads) + len(order)
        capacity_keys = np.sort(
            (self.capacity - loads[open_bins]) * stride + open_bins
        ).tolist()
        for item, length in zip(
            order.tolist(), self.lengths[order].tolist(), strict=True
        ):
            best_index = bisect_left(capacity_keys, length * stride)
            if best_index < len(capacity_keys):
                remaining, bin_id = divmod(capacity_keys.pop(best_index), stride)
            else:
                remaining = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            packing[item] = bin_id
            if remaining > length:
                insort(capacity_keys, (remaining - length) * stride + bin_id)
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]
