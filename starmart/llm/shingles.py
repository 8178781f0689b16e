"""Word shingle sets and their Jaccard similarity."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.texts import (
    Texts,
    first_occurrence_mask,
    lengths_to_offsets,
    per_text_keys,
    ranges,
    segmented_sum,
)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    A shingle is ``words`` consecutive words, with ASCII letters lowercased. A text with fewer words
    has a single shingle. A text with no words has no shingles and never matches.
    """

    words: int = 5
    percent: int = 75

    def fingerprinted_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints of each text's distinct shingles, and the per-text offsets."""
        words = texts.lowered().split()
        window_starts, hashes = words.windows(self.words)
        text_idx = words.owners[window_starts]
        is_first = first_occurrence_mask(per_text_keys(hashes, text_idx))
        return hashes[is_first], lengths_to_offsets(
            np.bincount(text_idx[is_first], minlength=len(texts))
        )

    def numbered_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Like ``fingerprinted_sets``, but return dense, collision-free shingle ids."""
        words = texts.lowered().split()
        positions = np.arange(len(words)) + self.words * words.owners
        padded = np.full(len(words) + self.words * (len(texts) + 1), -1, np.int32)
        padded[positions] = words.to_arrow().dictionary_encode().indices.to_numpy()

        window_counts = np.maximum(words.counts - self.words + 1, words.counts > 0)
        window_starts = ranges(words.offsets[:-1], window_counts)
        shingles = np.lib.stride_tricks.sliding_window_view(padded, self.words)[
            positions[window_starts]
        ]
        buffers = [None, pa.py_buffer(shingles.tobytes())]
        packed_shingles = pa.Array.from_buffers(
            pa.binary(4 * self.words), len(shingles), buffers
        )
        shingle_ids = packed_shingles.dictionary_encode().indices.to_numpy()

        keys = np.sort(words.owners[window_starts] << 32 | shingle_ids)
        keys = keys[np.diff(keys, prepend=-1) > 0]
        return keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(texts) + 1) << 32)

    def _suffices(self, overlap: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        return (overlap > 0) & (100 * overlap >= self.percent * (total_sizes - overlap))

    def linked_rows(self, left: Texts, right: Texts) -> np.ndarray:
        """Return a mask of the rows whose left and right texts meet the similarity threshold."""
        shingles, offsets = self.numbered_sets(left + right)
        sizes = np.diff(offsets)
        keys = np.sort(
            np.repeat(np.tile(np.arange(len(left)), 2), sizes) << 32 | shingles
        )
        overlap = np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(left)
        )
        return self._suffices(overlap, sizes[: len(left)] + sizes[len(left) :])

    def linked_across(self, left: Texts, right: Texts) -> Iterator[np.ndarray]:
        """Yield the indices of all matching right texts for each left text, in order."""
        shingles, offsets = self.numbered_sets(left + right)
        sizes = np.diff(offsets)
        right_start = offsets[len(left)]
        right_shingles = shingles[right_start:]
        right_offsets = offsets[len(left) :] - right_start
        in_left_text = np.zeros(len(shingles), np.uint8)
        for text_idx in range(len(left)):
            left_shingles = shingles[offsets[text_idx] : offsets[text_idx + 1]]
            in_left_text[left_shingles] = 1
            overlap = segmented_sum(in_left_text.take(right_shingles), right_offsets)
            in_left_text[left_shingles] = 0
            yield np.flatnonzero(
                self._suffices(overlap, len(left_shingles) + sizes[len(left) :])
            )
