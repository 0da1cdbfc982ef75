"""Executor-side steps for building a sparse word-level suffix tree.

A *window* is the shortest repeat to detect. Its *anchor* is its minimizer: the position whose next
``seed`` words have the smallest hash. This depends only on the window's content, so equal windows
have their anchors at the same offset, and a tree of only the anchored suffixes finds every repeat.
Adjacent windows usually share an anchor and are shuffled as a single leaf, which holds ``stretch``,
the text they cover, and ``lead``, the number of its words before the anchor.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from deskwatch.llm.batches import (
    WordBatch,
    lengths_to_offsets,
    distinct,
    extend_hashes,
    ngram_hashes,
    concat_ranges,
)

# Maximum number of times a single suffix can be sampled, regardless of its size in bytes.
MAX_DRAWS = 16

_POSITION_MASK = np.uint64(2**32 - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_hashes, hashes) < np.searchsorted(
        sorted_hashes, hashes, "right"
    )


class AnchoredSuffixes:
    """The anchored suffixes of a batch. Each covers ``n_windows`` windows, starting at word ``first``."""

    def __init__(self, texts: pa.Array, window: int, seed: int):
        self._window, self._seed = window, seed
        self._words = words = WordBatch(texts)
        self._symbols = words.hashes()
        seed_hashes = ngram_hashes(self._symbols, seed)
        sort_keys = (seed_hashes & ~_POSITION_MASK) | np.arange(
            len(seed_hashes), dtype=np.uint64
        )
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
        anchors = (
            _sliding_minimum(sort_keys, window - seed + 1)[window_starts]
            & _POSITION_MASK
        ).astype(np.int64)
        run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        self.anchor = anchors[run_starts]
        self.first = window_starts[run_starts]
        self.n_windows = np.diff(run_starts, append=len(window_starts))

    def _prefixes(self, starts: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
        """Yield the suffixes' prefix hashes for each length from 1 to ``max_length`` words."""
        hashes = np.full(len(starts), max_length, np.uint64)
        for depth in range(max_length):
            hashes = extend_hashes(hashes, self._symbols[starts + depth])
            yield hashes

    def _whole(self, window_starts: np.ndarray) -> np.ndarray:
        return deque(self._prefixes(window_starts, self._window), maxlen=1).pop()

    def _extents(
        self, first_word: np.ndarray, n_windows: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each run of windows."""
        return (
            self._words.starts[first_word],
            self._words.ends[first_word + n_windows + self._window - 2],
        )

    def sample_prefixes(
        self, samples_per_byte: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample prefix hashes of every length used for partitioning, at ``samples_per_byte`` of leaf text."""

        def sample_by_size(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            offsets = lengths_to_offsets(ends - starts)
            points = rng.uniform(
                0, offsets[-1], rng.poisson(offsets[-1] * samples_per_byte)
            )
            sampled_indices, draw_counts = np.unique(
                np.searchsorted(offsets[1:], points), return_counts=True
            )
            return np.repeat(sampled_indices, np.minimum(draw_counts, MAX_DRAWS))

        window_starts = concat_ranges(self.first, self.n_windows)
        anchors = self.anchor[
            sample_by_size(*self._extents(self.first, self.n_windows))
        ]
        window_starts = window_starts[sample_by_size(*self._extents(window_starts, 1))]
        return np.concatenate(
            [*self._prefixes(anchors, self._seed), self._whole(window_starts)]
        )

    def leaves(self, hot_prefixes: np.ndarray, n_groups: int, salt: int) -> dict:
        """Return the leaves, each assigned to a group by its shortest prefix not in ``hot_prefixes``.

        A prefix longer than the seed would separate leaves whose shared windows extend to the left.
        So when the full seed is hot, each window becomes its own suffix. A window that is also hot
        is already known to repeat, so runs of those carry no text and are distributed by ``salt``.
        """
        prefix_hashes = np.zeros(len(self.anchor), np.uint64)
        is_unassigned = np.ones(len(self.anchor), bool)
        for hashes in self._prefixes(self.anchor, self._seed):
            prefix_hashes[is_unassigned] = hashes[is_unassigned]
            is_unassigned[is_unassigned] = _isin_sorted(
                hashes[is_unassigned], hot_prefixes
            )
        is_assigned = ~is_unassigned
        window_starts = concat_ranges(
            self.first[is_unassigned], self.n_windows[is_unassigned]
        )
        window_hashes = self._whole(window_starts)
        is_hot = _isin_sorted(window_hashes, hot_prefixes)
        cold_windows = window_starts[~is_hot]
        hot_windows = window_starts[is_hot]
        run_starts = np.flatnonzero(np.diff(hot_windows, prepend=-2) != 1)

        first_word = np.concatenate(
            [self.first[is_assigned], cold_windows, hot_windows[run_starts]]
        )
        anchors = np.concatenate(
            [self.anchor[is_assigned], cold_windows, hot_windows[run_starts]]
        )
        n_windows = np.concatenate(
            [
                self.n_windows[is_assigned],
                np.ones_like(cold_windows),
                np.diff(run_starts, append=len(hot_windows)),
            ]
        )
        partition_keys = np.concatenate(
            [
                prefix_hashes[is_assigned],
                window_hashes[~is_hot],
                extend_hashes(window_hashes[is_hot][run_starts], salt),
            ]
        )
        data = self._words.data.tobytes()
        bounds = self._words.bounds
        starts, ends = (
            offsets[: len(first_word) - len(run_starts)].tolist()
            for offsets in self._extents(first_word, n_windows)
        )
        leaf_texts = [data[start:end] for start, end in zip(starts, ends)] + [
            None
        ] * len(run_starts)
        text_ids = np.searchsorted(bounds, first_word, "right") - 1
        return {
            "text": text_ids,
            "group": ((partition_keys >> np.uint64(32)) % np.uint64(n_groups)).astype(
                np.int32
            ),
            "first_word": (first_word - bounds[text_ids]).astype(np.int32),
            "n_words": (n_windows + self._window - 1).astype(np.int32),
            "lead": (anchors - first_word).astype(np.int32),
            "stretch": pa.array(leaf_texts, pa.binary()),
        }


@dataclass(frozen=True)
class _TreeLevel:
    """The leaves still under an internal node at a given depth, and the node each one belongs to."""

    leaves: np.ndarray
    nodes: np.ndarray

    def where(self, selector: np.ndarray) -> _TreeLevel:
        return _TreeLevel(self.leaves[selector], self.nodes[selector])

    def branch(self, labels: np.ndarray) -> _TreeLevel:
        """Split each node's leaves by edge label, dropping leaves that no longer share a node."""
        _, children = distinct(pa.array((self.nodes.astype(np.int64) << 32) | labels))
        return _TreeLevel(self.leaves, children).where(
            np.bincount(children)[children] > 1
        )


def _build_tree_levels(
    root: _TreeLevel,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> Iterator[_TreeLevel]:
    """Build a tree top-down and yield its levels, starting with ``root``.

    Leaf ``i`` consists of ``lengths[i]`` symbols, read from ``starts[i]`` in the direction ``step``.
    """
    level, depth = root, 0
    while len(level.leaves):
        yield level
        level = level.where(lengths[level.leaves] > depth)
        level = level.branch(symbols[starts[level.leaves] + step * depth])
        depth = depth + 1


def find_subtree_repeats(leaves: pa.Table, window: int, seed: int) -> pa.Table:
    """Return the repeated word range in each leaf's ``stretch``, for one group of subtrees.

    An internal node at depth ``seed`` or greater is a repeat starting at its leaves' anchors. A
    second tree, built from the words before those anchors, extends the repeat to the left. Leaves
    that share a node in both trees match over the sum of the two depths. Words are compared
    exactly here, so hashes only affect partitioning.
    """
    first_word, n_words, lead = (
        leaves[name].to_numpy() for name in ("first_word", "n_words", "lead")
    )
    words = WordBatch(leaves["stretch"].combine_chunks())
    symbols = words.distinct()[1]
    anchors = words.bounds[:-1] + lead
    words_before = np.zeros_like(lead)
    words_after = np.where(words.counts == 0, n_words, 0)

    root = _TreeLevel(np.arange(len(lead)), np.zeros_like(lead))
    for depth, right_level in enumerate(
        _build_tree_levels(root, symbols, anchors, words.counts - lead, 1)
    ):
        if depth == seed:
            left_levels = list(
                _build_tree_levels(right_level, symbols, anchors - 1, lead, -1)
            )
        if depth >= seed and window - depth < len(left_levels):
            left_level = left_levels[window - depth]
            _, right_indices, left_indices = np.intersect1d(
                right_level.leaves,
                left_level.leaves,
                assume_unique=True,
                return_indices=True,
            )
            repeated_leaves = (
                right_level.where(right_indices)
                .branch(left_level.nodes[left_indices])
                .leaves
            )
            words_before[repeated_leaves] = np.maximum(
                words_before[repeated_leaves], window - depth
            )
            words_after[repeated_leaves] = depth
    repeats = {
        "key": leaves["key"],
        "first_word": first_word + lead - words_before,
        "n_words": words_before + words_after,
    }
    return pa.table(repeats).filter(words_after > 0)
