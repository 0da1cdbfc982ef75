"""Shingle sets, bottom-k sketches and near-duplicate matching within a bounded tile of texts.

Each set is a sorted array of 64-bit shingle hashes, so its bottom-k sketch is its first k values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskwatch.llm.batches import (
    WordBatch,
    lengths_to_offsets,
    ngram_hashes,
    segment_ids,
    segment_sums,
)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    A shorter text yields a single shingle, or none if it has no words.
    """
    words = WordBatch(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingles = ngram_hashes(word_hashes, shingle_size).view(np.int64)
    sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start >= shingle_size:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
        else:
            sets.append(
                ngram_hashes(word_hashes[start:end], max(end - start, 1)).view(np.int64)
            )
    return sets


def min_sketch_overlap(sketch_size: int, similarity: float, miss_rate: float) -> int:
    """Return the number of shared values to require in the sketch of a pair's union.

    A pair with the given ``similarity`` falls below this cutoff with probability at most ``miss_rate``.
    """
    probabilities = (
        math.comb(sketch_size, overlap)
        * similarity**overlap
        * (1 - similarity) ** (sketch_size - overlap)
        for overlap in range(sketch_size + 1)
    )
    return sum(cdf <= miss_rate for cdf in accumulate(probabilities))


def _search_sorted(
    query: np.ndarray, candidates: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary-search the sorted ``query`` for every value in ``candidates``.

    Return each value's insertion index, a mask of the values found, and the candidates' offsets.
    """
    values = np.concatenate(candidates)
    ranks = np.searchsorted(query, values)
    return (
        ranks,
        query[np.minimum(ranks, len(query) - 1)] == values,
        lengths_to_offsets([len(c) for c in candidates]),
    )


@dataclass(frozen=True)
class SimilarityRule:
    """Near-duplicate criteria: a Jaccard threshold and the sketch overlap required before an exact check."""

    width: int
    threshold: Fraction
    sketch_size: int
    agreement: int

    def _reaches(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def plausible(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Prefilter candidates by whether they share enough of the union's k smallest values with ``query``."""
        k = self.sketch_size
        ranks, is_shared, offsets = _search_sorted(
            query[:k], [candidate[:k] for candidate in candidates]
        )
        unshared_before = lengths_to_offsets(~is_shared)
        union_ranks = (
            ranks
            + unshared_before[:-1]
            - unshared_before[offsets[segment_ids(offsets)]]
        )
        overlap = segment_sums(is_shared & (union_ranks < k), offsets)
        union_size = np.minimum(len(query[:k]) + segment_sums(~is_shared, offsets), k)
        # A union of fewer than k values fits entirely in the sketch, so its similarity is exact.
        return np.where(
            union_size < k,
            self._reaches(overlap, union_size),
            overlap >= self.agreement,
        )

    def linked(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Check whether each candidate's exact Jaccard similarity to ``query`` meets the threshold."""
        _, is_shared, offsets = _search_sorted(query, candidates)
        intersection_size = segment_sums(is_shared, offsets)
        return self._reaches(
            intersection_size, len(query) + np.diff(offsets) - intersection_size
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Merge the ``component`` labels of near-duplicate texts and return the changed (old, new) pairs.

        Texts already in the same component are never compared, so a tile of near-duplicates costs one
        comparison per text, and the output never has more rows than the input. A pair is also pruned
        if shingles unique to one text in the tile already put it below the threshold, as with pages
        generated from the same template.
        """
        sets = shingle_sets(tile["text"].combine_chunks(), self.width)
        sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_idx, doc_freq = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        shared_counts = segment_sums(
            doc_freq[shingle_idx] > 1, lengths_to_offsets(sizes)
        )
        old_labels = tile["component"].to_numpy()
        new_labels = old_labels.copy()
        for row, query in enumerate(sets):
            max_overlap = np.minimum(shared_counts[:row], shared_counts[row])
            pending = np.flatnonzero(
                self._reaches(max_overlap, sizes[:row] + len(query) - max_overlap)
            )
            batch_size = 1
            while len(pending := pending[new_labels[pending] != new_labels[row]]):
                candidates, pending, batch_size = (
                    pending[:batch_size],
                    pending[batch_size:],
                    batch_size * 16,
                )
                for check in (self.plausible, self.linked):
                    candidates = (
                        candidates[check(query, [sets[i] for i in candidates])]
                        if len(candidates)
                        else candidates
                    )
                if len(candidates):
                    merged_labels = np.append(new_labels[candidates], new_labels[row])
                    new_labels[np.isin(new_labels, merged_labels)] = merged_labels.min()
        return pa.table({"node": old_labels, "component": new_labels}).filter(
            old_labels != new_labels
        )
