"""A minimal acyclic finite-state transducer mapping words to token ids, stored as a flat array.

Each arc consumes one byte and emits the ids that are determined at that point. Emitting outputs as
early as possible lets words with a common suffix share states, and merging equivalent states yields
the minimal transducer. See Mihov and Maurel, "Direct Construction of Minimal Acyclic
Subsequential Transducers" (2001).
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from deskwatch.llm.batches import (
    lengths_to_offsets,
    flatten_to_bytes,
    concat_ranges,
    segment_sums,
)

MAX_WORD_BYTES = 64

_CELL_DTYPE = np.dtype("<u4")
# This byte never occurs in valid UTF-8, so it is safe to use as a terminator.
_END_OF_WORD = 0xFF
_MAX_STATES = 2**24


def compile_lexicon(entries: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Build and serialize a :class:`Lexicon` transducer for words of up to :data:`MAX_WORD_BYTES` bytes.

    The array holds, in order: the root state, the number of arcs, the sorted arc keys (source state
    and input byte), the arc target states, the arc output offsets, and all output token ids.
    """
    states: dict[tuple, int] = {}

    def build_state(
        words: list[tuple[bytes, tuple[int, ...]]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(words, lambda entry: entry[0][depth]):
            group = list(group)
            common_ids = (
                commonprefix([ids for _, ids in group]) if group[1:] else group[0][1]
            )
            arcs.append(
                (
                    label,
                    common_ids[n_emitted:],
                    build_state(
                        [] if label == _END_OF_WORD else group,
                        depth + 1,
                        len(common_ids),
                    ),
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    root = build_state(
        sorted((word + bytes([_END_OF_WORD]), ids) for word, ids in entries.items()),
        0,
        0,
    )
    if len(states) > _MAX_STATES:
        raise ValueError(f"a lexicon holds at most {_MAX_STATES} states")
    arcs = [
        (state << 8 | label, target, ids)
        for state, state_arcs in enumerate(states)
        for label, ids, target in state_arcs
    ]
    keys, targets, outputs = zip(*arcs) if arcs else ((), (), ())
    output_offsets = lengths_to_offsets([len(ids) for ids in outputs])
    return np.array(
        [root, len(arcs), *keys, *targets, *output_offsets, *chain(*outputs)],
        _CELL_DTYPE,
    ).tobytes()


class Lexicon:
    """A compiled transducer, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str):
        cells = np.asarray(np.memmap(path, _CELL_DTYPE, mode="r"))
        self._root, self.n_arcs = cells[:2].tolist()
        section_offsets = np.cumsum([self.n_arcs, self.n_arcs, self.n_arcs + 1])
        self._keys, self._targets, self._ends, self._ids = np.split(
            cells[2:], section_offsets
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the id count per word (0 if unknown).

        The traversal is vectorized: all words advance by one byte per iteration.
        """
        data, offsets = flatten_to_bytes(words)
        labels = np.insert(data, offsets[1:], _END_OF_WORD)
        offsets = offsets + np.arange(len(offsets))
        arcs = np.zeros(len(labels), np.int64)
        is_known = np.zeros(len(words), bool)
        active_words = np.arange(len(words) if self.n_arcs else 0)
        positions = offsets[active_words]
        states = np.full(len(active_words), self._root, _CELL_DTYPE)
        while len(active_words):
            search_keys = (states << 8) | labels[positions]
            arc_ids = np.minimum(
                np.searchsorted(self._keys, search_keys), self.n_arcs - 1
            )
            arcs[positions], has_arc, is_end = (
                arc_ids,
                self._keys[arc_ids] == search_keys,
                labels[positions] == _END_OF_WORD,
            )
            is_known[active_words[has_arc & is_end]] = True
            still_active = has_arc & ~is_end
            active_words = active_words[still_active]
            positions = positions[still_active] + 1
            states = self._targets[arc_ids[still_active]]
        path_lengths = np.diff(offsets) * is_known
        arcs = arcs[concat_ranges(offsets[:-1], path_lengths)]
        starts = self._ends[arcs].astype(np.int64)
        n_emitted = self._ends[arcs + 1] - starts
        return self._ids[concat_ranges(starts, n_emitted)].astype(
            np.int32
        ), segment_sums(n_emitted, lengths_to_offsets(path_lengths))
