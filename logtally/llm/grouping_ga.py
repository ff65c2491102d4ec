"""A single island of an island-model grouping genetic algorithm for bin packing.

Each gene is a whole bin, as in Falkenauer, "A hybrid grouping genetic algorithm for bin packing"
(1996). A packing is an array mapping each item to a bin ID. Bin IDs are contiguous and zero-based.
"""

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_MOST_INJECTED_BINS = 8
_DISSOLVED_BINS = 3
_ORDER_NOISE = 0.05


class Island:
    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self._chance = rng
        volume_bound = -(-int(self._sizes.sum()) // capacity)
        self._fewest_bins = max(
            volume_bound, int(np.count_nonzero(2 * self._sizes > capacity))
        )

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, which favours uneven loads."""
        fill_ratios = self._loads(packing) / self._capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def evolve(
        self, population: list[np.ndarray], size: int, children: int
    ) -> list[np.ndarray]:
        """Fill the population, breed ``children`` offspring and return the top ``size``, best first.

        The first individual is seeded with best-fit decreasing, and elitism guarantees the result
        is no worse. Stops early once the lower bound on the bin count is reached.
        """
        scored = {self.cost(packing): packing for packing in population}
        for iteration in range(min(0, len(scored) - size), children):
            if scored and min(scored) < self._fewest_bins:
                break
            if iteration < 0:
                child = self._founder(noise=_ORDER_NOISE if scored else 0)
            else:
                parent_costs = self._chance.choice(list(scored), (2, 2)).min(axis=1)
                child = self.crossover(*(scored[cost] for cost in parent_costs))
            scored[self.cost(child)] = child
            scored = {cost: scored[cost] for cost in sorted(scored)[:size]}
        return [scored[cost] for cost in sorted(scored)]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject a random sample of the donor's well-filled bins into the receiver.

        Receiver bins containing an injected item are removed to avoid duplicates. As a mutation,
        a few of its least-filled bins are also removed. Their remaining items are then reinserted.
        """
        donor_loads = self._loads(donor)
        loads = self._loads(receiver)
        well_filled = np.flatnonzero(donor_loads >= np.median(donor_loads))
        sampled = self._chance.choice(
            well_filled, self._chance.integers(_MOST_INJECTED_BINS) + 1
        )
        injected = np.isin(donor, sampled)
        noisy_slack = (self._capacity - loads) * self._chance.random(len(loads))
        removed = np.concatenate(
            [receiver[injected], np.argsort(-noisy_slack)[:_DISSOLVED_BINS]]
        )

        child = np.where(np.isin(receiver, removed), _UNASSIGNED, receiver)
        child[injected] = len(loads) + donor[injected]
        in_use = np.bincount(child + 1) > 0
        in_use[0] = False
        child = (np.cumsum(in_use) - 1)[child + 1]
        self._trade_up(child)
        unassigned = np.flatnonzero(child == _UNASSIGNED)
        return self._best_fit(
            child, unassigned[np.argsort(-self._sizes[unassigned], kind="stable")]
        )

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._sizes)[1:].astype(np.int64)

    def _founder(self, noise: float) -> np.ndarray:
        noisy_sizes = self._sizes * self._chance.normal(1, noise, len(self._sizes))
        empty_packing = np.full(len(self._sizes), _UNASSIGNED)
        return self._best_fit(empty_packing, np.argsort(-noisy_sizes, kind="stable"))

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap each unassigned item with a smaller packed one, choosing the largest gain that fits.

        Bin loads only increase, and the total unassigned size only decreases.
        """
        slack = np.append(self._capacity - self._loads(packing), 0)
        candidates = np.flatnonzero(slack[packing] > 0)
        for item in np.flatnonzero(packing == _UNASSIGNED):
            gain = self._sizes[item] - self._sizes[candidates]
            gain[gain > slack[packing[candidates]]] = 0
            if gain.max(initial=0) > 0:
                best_index = gain.argmax()
                evicted, candidates[best_index] = candidates[best_index], item
                packing[item], packing[evicted] = packing[evicted], _UNASSIGNED
                slack[packing[item]] -= gain[best_index]

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign ``items`` in order to the fullest bin they fit in, opening new bins as needed."""
        slack = self._capacity - self._loads(packing)
        open_bins = sorted(
            zip(slack[slack > 0].tolist(), np.flatnonzero(slack).tolist())
        )
        num_bins, assignments = len(slack), []
        for size in self._sizes[items].tolist():
            best_index = bisect_left(open_bins, (size, 0))
            if best_index < len(open_bins):
                remaining, bin_id = open_bins.pop(best_index)
            else:
                remaining = self._capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            if remaining > size:
                insort(open_bins, (remaining - size, bin_id))
            assignments.append(bin_id)
        packing[items] = assignments
        return packing
