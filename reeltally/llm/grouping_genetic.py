"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), run on a single island.

Each gene is a bin. Crossover injects well-filled bins from one parent into the other, removes the
existing bins that now contain duplicate items, and reinserts the displaced items using best fit.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from dataclasses import dataclass
from itertools import count

import numpy as np

UNASSIGNED = -1
MAX_INJECTED_BINS = 8
MAX_ELIMINATED_BINS = 24

# Initial packings sort items by decreasing length, perturbing each length by up to this fraction.
INITIAL_POPULATION_NOISE = 0.15


@dataclass(frozen=True)
class Packing:
    """A candidate solution: each item's bin assignment and each bin's load. No bin is empty."""

    bins: np.ndarray
    loads: np.ndarray

    def fitness(self) -> tuple[int, int]:
        """Rank by fewer bins, then by more uneven loads, which are closer to eliminating a bin."""
        return -len(self.loads), int(self.loads @ self.loads)


@dataclass(frozen=True)
class Island:
    """A bin packing instance and the random number generator for one island."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def packing(self, bins: np.ndarray) -> Packing:
        """Build a packing from bin assignments, renumbering the bins consecutively."""
        loads = np.bincount(bins, self.lengths).astype(np.int64)
        return Packing((np.cumsum(loads > 0) - 1)[bins], loads[loads > 0])

    def founders(self, population_size: int) -> list[Packing]:
        """Create the initial population, including best-fit decreasing so the result is no worse."""
        unassigned = np.full(len(self.lengths), UNASSIGNED)
        return [
            self._best_fit(unassigned, noise)
            for noise in np.linspace(0, INITIAL_POPULATION_NOISE, population_size)
        ]

    def evolve(
        self, population: list[Packing], population_size: int, num_offspring: int
    ) -> list[Packing]:
        """Return the fittest ``population_size`` packings after ``num_offspring`` crossovers.

        Stops early if the best packing reaches the lower bound on the number of bins.
        """
        volume_bound = math.ceil(self.lengths.sum() / self.capacity)
        lower_bound = max(volume_bound, np.sum(2 * self.lengths > self.capacity))
        by_fitness = {packing.fitness(): packing for packing in population}
        for _ in range(num_offspring):
            if len(by_fitness[max(by_fitness)].loads) == lower_bound:
                break
            ranking = sorted(by_fitness, reverse=True)[:population_size]
            tournament_winners = self.random.integers(len(ranking), size=(2, 2)).min(
                axis=1
            )
            child = self.cross(
                *(by_fitness[ranking[winner]] for winner in tournament_winners)
            )
            by_fitness = {fitness: by_fitness[fitness] for fitness in ranking} | {
                child.fitness(): child
            }
        return [
            by_fitness[fitness]
            for fitness in sorted(by_fitness, reverse=True)[:population_size]
        ]

    def cross(self, receiver: Packing, donor: Packing) -> Packing:
        """Create a child by crossover, eliminating some underfilled receiver bins as mutation."""
        injected_bins = self._draw(donor.loads >= donor.loads.mean(), MAX_INJECTED_BINS)
        is_injected = np.isin(donor.bins, injected_bins)
        eliminated_bins = self._draw(
            self.capacity - receiver.loads + 1, MAX_ELIMINATED_BINS
        )
        is_displaced = np.isin(
            receiver.bins, np.append(receiver.bins[is_injected], eliminated_bins)
        )
        bins = np.where(is_displaced, UNASSIGNED, receiver.bins)
        bins[is_injected] = len(receiver.loads) + donor.bins[is_injected]
        return self._best_fit(bins, self.random.uniform(0, INITIAL_POPULATION_NOISE))

    def _draw(self, weights: np.ndarray, max_samples: int) -> np.ndarray:
        cumulative_weights = np.cumsum(weights)
        samples = self.random.integers(
            cumulative_weights[-1], size=self.random.integers(1, max_samples + 1)
        )
        return np.searchsorted(cumulative_weights, samples, side="right")

    def _best_fit(self, bins: np.ndarray, noise: float) -> Packing:
        """Place each unassigned item, longest first, in the fullest bin with enough capacity."""
        items = np.flatnonzero(bins == UNASSIGNED)
        is_assigned = bins != UNASSIGNED
        noisy_lengths = self.lengths[items] * self.random.uniform(
            1 - noise, 1 + noise, len(items)
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        min_length = int(self.lengths[items].min(initial=self.capacity))

        free_space = self.capacity - np.bincount(
            bins[is_assigned], self.lengths[is_assigned]
        ).astype(np.int64)
        usable_bins = np.flatnonzero(
            (free_space >= min_length) & (free_space < self.capacity)
        )
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        new_bin_ids = count(len(free_space))
        assignments = []
        for length in self.lengths[items].tolist():
            index = bisect_left(open_bins, (length,))
            remaining, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, next(new_bin_ids))
            )
            assignments.append(bin_id)
            if remaining - length >= min_length:
                insort(open_bins, (remaining - length, bin_id))
        bins = bins.copy()
        bins[items] = assignments
        return self.packing(bins)
