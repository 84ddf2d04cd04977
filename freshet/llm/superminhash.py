"""Shingle sets, SuperMinHash signatures (Ertl, 2017) and LSH banding parameters for a similarity threshold."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from freshet.llm.arrays import differs_from_previous, run_offsets, run_ids, mix64
from freshet.llm.text import Words

SLOT_TYPE = np.dtype("<u2")
_UNSET = np.iinfo(np.uint64).max
_PICK_BITS = 24


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative bound for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``threshold``. Candidate generation misses a pair exactly at the threshold with probability at most
    ``miss_rate``; the probability drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    slots: int = 180
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        if self._banding_misses(1) > self.miss_rate:
            raise ValueError(
                f"{self.slots} slots are too few for a threshold of {self.threshold}"
            )

    @cached_property
    def band_slots(self) -> int:
        """The largest (most selective) LSH band width that satisfies ``miss_rate``."""
        return max(
            width
            for width in range(1, self.slots + 1)
            if self._banding_misses(width) <= self.miss_rate
        )

    @property
    def bands(self) -> int:
        return self.slots // self.band_slots

    @cached_property
    def agreeing_slots(self) -> int:
        """The number of matching slots required of a candidate, given the miss rate budget left after banding."""
        m, p = self.slots, self.threshold
        binomial_cdf = accumulate(
            math.comb(m, k) * p**k * (1 - p) ** (m - k) for k in range(m)
        )
        return sum(
            prob <= self.miss_rate - self._banding_misses(self.band_slots)
            for prob in binomial_cdf
        )

    def is_reached(
        self, overlap: np.ndarray | int, total: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether ``overlap / total`` meets the threshold, using exact arithmetic."""
        return overlap * self._ratio.denominator >= total * self._ratio.numerator

    def links(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether two sorted shingle sets meet the Jaccard threshold. Empty sets never match."""
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        return overlap > 0 and self.is_reached(overlap, len(a) + len(b) - overlap)

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _banding_misses(self, width: int) -> float:
        return (1 - self.threshold**width) ** (self.slots // width)


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the shingle count per text.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words yields one shingle of all its words.
    """
    words = Words.split(pc.ascii_lower(texts))
    is_complete = words.places >= np.repeat(
        np.minimum(words.lengths, shingle_words) - 1, words.lengths
    )
    shingles = words.ngrams(shingle_words)[is_complete]
    text_ids = words.owners[is_complete]
    for start, stop in pairwise(run_offsets(np.bincount(text_ids)).tolist()):
        shingles[start:stop].sort()
    is_distinct = differs_from_previous(text_ids, shingles)
    return shingles[is_distinct], np.bincount(
        text_ids[is_distinct], minlength=len(texts)
    )


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, slots: int
) -> np.ndarray:
    """Compute ``slots`` short fingerprints per set. A slot matches with probability equal to the Jaccard similarity.

    Each element generates its own permutation of the slots and assigns the slot at rank ``j`` a candidate value of
    ``j`` plus a random fraction. Each slot keeps its minimum. Because no element can have low values in many slots,
    estimates have lower variance than with independent hashes. A set terminates early once all its slots are
    filled, since later ranks cannot lower a minimum, so a large set needs only one hash per element.
    """
    min_values = np.full((len(sizes), slots), _UNSET)
    set_ids, active_sets = run_ids(sizes), sizes > 0
    for rank, seed in enumerate(mix64(np.arange(1, slots + 1, dtype=np.uint64))):
        hashes = mix64(elements ^ seed)
        swap_idx = rank + (
            ((hashes & ((1 << _PICK_BITS) - 1)) * (slots - rank)) >> _PICK_BITS
        ).astype(np.int64)
        if rank == 0:
            slot = swap_idx
        else:
            if rank == 1:
                # Allocate Fisher-Yates state only for elements that are still active after the first rank.
                rows = np.arange(len(elements))
                permutations = np.tile(
                    np.arange(slots, dtype=np.min_scalar_type(slots)), (len(rows), 1)
                )
                permutations[rows, slot] = 0
            slot = permutations[rows, swap_idx]
            permutations[rows, swap_idx] = permutations[rows, rank]
        candidate_values = (hashes >> _PICK_BITS) + (rank << (64 - _PICK_BITS))
        np.minimum.at(min_values.reshape(-1), set_ids * slots + slot, candidate_values)

        active_sets[active_sets] = min_values[active_sets].max(axis=1) == _UNSET
        if not active_sets.any():
            break
        active_elements = active_sets[set_ids]
        elements = elements[active_elements]
        set_ids = set_ids[active_elements]
        slot = slot[active_elements]
        if rank:
            rows = rows[active_elements]
    return min_values.astype(SLOT_TYPE)
