"""Circulant MinHash (Li and Li, 2022), which computes a full signature from two permutations.

The first permutation scatters a set over the universe. Coordinate ``k`` of the signature is the
set's minimum under the second permutation, shifted circularly by ``k``. All shifts of one element
are adjacent entries of that permutation, so they cost one contiguous read and no hashing.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starmart.llm.texts import mix64

_ELEMENTS_PER_BATCH = 256


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of length ``bands * rows`` over a universe of size ``2 ** bits``.

    Two sets with Jaccard similarity ``s`` share no LSH band with probability
    ``(1 - s ** rows) ** bands``. With the defaults, this false negative rate is 3e-8 at 0.75.
    """

    bands: int = 64
    rows: int = 5
    bits: int = 20
    seed: int = 0

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        signature_length = self.bands * self.rows
        initial_perm, ranks = (
            rng.permutation(1 << self.bits).astype(np.int32) for _ in range(2)
        )
        wrapped = np.concatenate([ranks, ranks[: signature_length - 1]])
        return initial_perm, np.lib.stride_tricks.sliding_window_view(
            wrapped, signature_length
        )

    def signatures(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per segment of ``elements``, which are 64-bit fingerprints."""
        initial_perm, shifts = self._permutations
        positions = initial_perm[(elements >> (64 - self.bits)).view(np.int64)].astype(
            np.intp
        )
        signatures = np.full(
            (len(offsets) - 1, shifts.shape[1]), 1 << self.bits, np.int32
        )
        for signature, start, end in zip(
            signatures, offsets.tolist(), offsets[1:].tolist()
        ):
            for batch_start in range(start, end, _ELEMENTS_PER_BATCH):
                ranks = shifts[
                    positions[batch_start : min(batch_start + _ELEMENTS_PER_BATCH, end)]
                ]
                np.minimum(signature, ranks.min(axis=0), out=signature)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each band of each signature."""
        bands = signatures.reshape(len(signatures), self.bands, self.rows)
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = mix64(keys + bands[:, :, row].astype(np.uint64))
        return keys.view(np.int64)
