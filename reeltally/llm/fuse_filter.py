"""Binary fuse filters (Graf and Lemire, 2022): approximate set membership at 9 to 10 bits per key.

Each key hashes to three slots in consecutive segments of a byte array. Slot values are assigned so
that a member's slots XOR to its fingerprint. There are no false negatives, and the false positive
rate is 1/256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from reeltally.llm.words import mix64

ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    """A membership filter for a static set of unsigned 64-bit keys."""

    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build the filter. Construction occasionally fails and is retried with the next seed."""
        keys = np.unique(keys)
        # Segment length and load factor follow the paper's formulas for arity 3.
        log_size = math.log(max(len(keys), 2))
        segment_length = 2 ** min(int(log_size / math.log(3.33) + 2.25), 16)
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        num_segments = max(math.ceil(capacity / segment_length), ARITY)
        attempts = (
            cls(seed, segment_length, np.zeros(num_segments * segment_length, np.uint8))
            for seed in count()
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is False for keys that are definitely not in the set."""
        slot_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.slots[slot_indices]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(mix64(keys) + np.uint64(self.seed))
        num_start_segments = len(self.slots) // self.segment_length - ARITY + 1
        hash_indices = np.arange(ARITY, dtype=np.uint64)[:, None]
        segments = (hashes >> 8) % num_start_segments + hash_indices
        offsets = (mix64(hashes) >> (20 * hash_indices)) % self.segment_length
        return (segments * self.segment_length + offsets).astype(
            np.intp
        ), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, then assign slot values in reverse order."""
        slot_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(slot_indices.ravel(), minlength=len(self.slots))
        key_index_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(
            key_index_sums, slot_indices.ravel(), np.tile(np.arange(len(keys)), ARITY)
        )

        rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slot_indices[:, peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, ARITY))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False
        for peeled, assigned_slots in reversed(rounds):
            other_slots_xor = np.bitwise_xor.reduce(self.slots[slot_indices[:, peeled]])
            self.slots[assigned_slots] = fingerprints[peeled] ^ other_slots_xor
        return True
