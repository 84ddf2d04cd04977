"""Vectorized local alignment of batches of word sequence pairs (Smith and Waterman, 1981)."""

from dataclasses import dataclass

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1
_MAX_CELLS_PER_BATCH = 1 << 16
# Each cell packs its score into the high 32 bits and its alignment start into the low 32, avoiding a traceback.
_SCORE_UNIT = 1 << 32


@dataclass(frozen=True)
class Stretches:
    """Sequences stored as slices of a flat ``words`` array, defined by ``starts`` and ``lengths``."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> "Stretches":
        return Stretches(self.words, self.starts[indices], self.lengths[indices])

    def padded(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a padded matrix with one sequence per row, and a mask of the non-padding cells."""
        positions = np.arange(self.lengths.max())
        return (
            self.words.take(self.starts[:, None] + positions, mode="clip"),
            positions < self.lengths[:, None],
        )


def smith_waterman(items: Stretches, passages: Stretches) -> np.ndarray:
    """Align each non-empty item to its passage; return the best score and the first and last aligned passage index."""
    results = np.zeros((3, len(items.lengths)), np.int64)
    length_buckets = np.frexp(items.lengths)[1] * 64 + np.frexp(passages.lengths)[1]
    for bucket in np.unique(length_buckets):
        bucket_rows = np.flatnonzero(length_buckets == bucket)
        batch_size = max(1, _MAX_CELLS_PER_BATCH // passages.lengths[bucket_rows].max())
        for rows in np.split(
            bucket_rows, range(batch_size, len(bucket_rows), batch_size)
        ):
            results[:, rows] = _align_batch(items.take(rows), passages.take(rows))
    return results


def _align_batch(
    items: Stretches, passages: Stretches
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    item_words, item_mask = items.padded()
    passage_words, passage_mask = passages.padded()
    initial_cells = np.arange(passage_words.shape[1] + 1)
    gap_penalties = initial_cells * GAP * _SCORE_UNIT
    cells = best_cells = np.tile(initial_cells, (len(passage_words), 1))
    for word, word_mask in zip(item_words.T, item_mask.T, strict=True):
        is_match = (passage_words == word[:, None]) & passage_mask & word_mask[:, None]
        diagonal_cells = cells[:, :-1] + np.where(
            is_match, MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        cells = np.maximum(cells + GAP * _SCORE_UNIT, initial_cells)
        np.maximum(cells[:, 1:], diagonal_cells, out=cells[:, 1:])
        # With a linear gap penalty, a single cumulative maximum handles any number of skipped passage words.
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        best_cells = np.maximum(best_cells, cells)
    end = (best_cells // _SCORE_UNIT).argmax(axis=1)
    scores, start = np.divmod(best_cells[np.arange(len(best_cells)), end], _SCORE_UNIT)
    return scores, start, end - 1
