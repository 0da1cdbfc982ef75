"""Array views of a batch of texts, for the steps that run inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

BATCH_BYTES = 2**21

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """A translation table that maps the bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# Every character beyond ASCII counts as a letter.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the ranges, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the index of the piece that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each piece of the integers ``values``; 0 for an empty piece."""
    return np.diff(lengths_to_offsets(values)[bounds])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The pieces of ``values`` as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The pieces of the bytes ``data`` as an Arrow array."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and each text's bounds in them. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values, and each value's index among them."""
    coded = values.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


def interleave(chosen: np.ndarray, these: pa.Array, others: pa.Array) -> pa.Array:
    """``these`` in the places that are ``chosen``, and ``others`` in the rest."""
    places = np.where(chosen, np.cumsum(chosen), len(these) + np.cumsum(~chosen)) - 1
    return pa.concat_arrays([these, others]).take(places)


def slice_by_bytes(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of about ``size`` bytes; a run exceeds that by one text at most."""
    starts = flatten_to_bytes(texts)[1][:-1]
    cuts = [*np.unique(starts // size, return_index=True)[1].tolist(), len(texts)]
    return map(slice, cuts, cuts[1:])


def extend_hashes(hashes: np.ndarray, symbols: np.ndarray | int) -> np.ndarray:
    """The 64-bit hashes of sequences after one more symbol each."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER
    return ((mixed ^ (mixed >> np.uint64(32))) + symbols) * _HASH_MULTIPLIER


def ngram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` symbols from every position that has as many left."""
    count = max(len(symbols) - width + 1, 0)
    hashes = np.ones(count, np.uint64)
    for step in range(width):
        hashes = extend_hashes(hashes, symbols[step : step + count])
    return hashes


class WordBatch:
    """The words of a batch of texts: their maximal runs of bytes from a :func:`byte_class`.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, letters: bytes = NOT_SPACE):
        self.data, self.text_bounds = flatten_to_bytes(texts)
        self._inside = np.frombuffer(self.data.tobytes().translate(letters), bool)
        joined = np.zeros(len(self.data) + 1, bool)
        joined[1:-1] = self._inside[:-1] & self._inside[1:]
        joined[self.text_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~joined[:-1])
        self.ends = np.flatnonzero(self._inside & ~joined[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def letters(self) -> np.ndarray:
        """The bytes of all words end to end."""
        return self.data[self._inside]

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words as strings, and each word's index among them."""
        return distinct(
            to_binary_array(self.letters(), self.ends - self.starts).view(
                pa.large_string()
            )
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        vocabulary, indices = self.distinct()
        spellings = vocabulary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )[indices]

    def covered(self, firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Whether each word lies in one of the half-open ranges of word indices."""
        size = len(self.starts) + 1
        return (
            np.cumsum(
                np.bincount(firsts, minlength=size) - np.bincount(stops, minlength=size)
            )[:-1]
            > 0
        )

    def inside(self, spans: pa.ListArray) -> np.ndarray:
        """Whether each word lies in one of its text's spans, given by ``first_word`` and ``n_words``."""
        flat = spans.flatten()
        origins = np.repeat(self.bounds[:-1], spans.value_lengths().fill_null(0))
        firsts = origins + flat.field("first_word").to_numpy()
        return self.covered(firsts, firsts + flat.field("n_words").to_numpy())

    def spans(self, chosen: np.ndarray) -> pa.ListArray:
        """Per text, its maximal runs of ``chosen`` words, as :data:`SPANS` describes them."""
        joined = np.zeros(len(chosen) + 1, bool)
        joined[1:-1] = chosen[:-1] & chosen[1:]
        joined[self.bounds] = False
        first = np.flatnonzero(chosen & ~joined[:-1])
        last = np.flatnonzero(chosen & ~joined[1:])
        bounds = np.searchsorted(first, self.bounds)
        text = segment_ids(bounds)
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        origin, start, end = (
            offsets - np.searchsorted(continuations, offsets)
            for offsets in (self.text_bounds[text], self.starts[first], self.ends[last])
        )
        fields = [
            start - origin,
            end - origin,
            first - self.bounds[text],
            last - first + 1,
        ]
        return to_list_array(
            pa.StructArray.from_arrays(
                fields, ["start", "end", "first_word", "n_words"]
            ),
            bounds,
        )


# Stretches of a text: half-open offsets in code points, and the same in words. Both count from 0.
SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
