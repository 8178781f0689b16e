"""A read-only hash table backed by two flat arrays, for cheap broadcasts and batch lookups."""

import numpy as np


class FingerprintTable:
    """Maps distinct 64-bit fingerprints to numeric values using linear probing.

    A key's leading bits give its home slot. Keys are stored in ascending order, so a probe stops at
    the first key greater than or equal to the lookup key. The load factor is at most 0.5.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float) -> None:
        bits = (2 * len(keys) + 1).bit_length()
        self._shift = 64 - bits
        self._default = values.dtype.type(default)

        order = np.argsort(keys)
        ranks = np.arange(len(keys))
        slots = np.maximum.accumulate(self._homes(keys[order]) - ranks) + ranks
        size = slots.max(initial=1 << bits) + 2
        self._keys = np.full(size, np.iinfo(np.uint64).max, np.uint64)
        self._values = np.full(size, self._default)
        self._keys[slots], self._values[slots] = keys[order], values[order]

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self._shift).view(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or the default if the key is missing."""
        slots = self._homes(keys)
        slot_keys = self._keys[slots]
        pending = np.flatnonzero(slot_keys < keys)
        while len(pending):
            slots[pending] += 1
            slot_keys[pending] = self._keys[slots[pending]]
            pending = pending[slot_keys[pending] < keys[pending]]
        return np.where(slot_keys == keys, self._values[slots], self._default)
