"""Pre-tokenization and merge rules for a byte-level BPE tokenizer with an end-of-word suffix."""

from __future__ import annotations

import heapq
import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer, pre_tokenizers

from deskwatch.llm.batches import (
    lengths_to_offsets,
    flatten_to_bytes,
    interleave,
    to_list_array,
)
from deskwatch.llm.lexicon import MAX_WORD_BYTES

# Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

# Latin, Cyrillic and common punctuation: already in NFC and handled identically across Unicode versions.
_PLAIN_WORD_PATTERN = r"^[!-~\x{A1}-\x{12F}\x{400}-\x{45F}\x{2010}-\x{2027}]+$"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_NO_MERGE = np.iinfo(np.int32).max


def _get_word_pattern(spec: dict) -> str:
    """Return the pre-tokenizer's word regex, or raise ``ValueError`` if the tokenizer is unsupported."""
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [(step["type"], step.get("behavior")) for step in steps]
        == [("Split", "Removed"), ("ByteLevel", None)]
        and not any(
            token["normalized"] or token["single_word"]
            for token in spec["added_tokens"]
        )
    ):
        raise ValueError(
            "expected a byte-level BPE tokenizer that lower-cases, drops white space and marks word ends"
        )
    return steps[0]["pattern"]["Regex"]


class WordBpe:
    """A BPE model loaded from a ``tokenizers`` file and stored as arrays that are cheap to serialise to tasks."""

    def __init__(self, tokenizer_file: str | Path):
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        spec = json.loads(tokenizer_json)
        pattern = _get_word_pattern(spec)
        vocab = spec["model"]["vocab"]
        self.word_end = spec["model"]["end_of_word_suffix"]
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special = (
            "|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
            or "\\A\\n"
        )
        self.tokens = pa.array(
            sorted(vocab | self._specials, key=(vocab | self._specials).get)
        )

        self._word_or_newline = regex.compile(f"{pattern}|\n")
        self._normalizer = Tokenizer.from_str(tokenizer_json).normalizer
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._inner, self._last = (
            np.array([vocab[char + suffix] for char in alphabet])
            for suffix in ("", self.word_end)
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array([vocab[left + right] for left, right in merges])
        self._rank_of: dict[int, int] = {}

    def token_bytes(self) -> pa.Array:
        """Return the decoded bytes of each token id, with a trailing space on tokens that end a word."""

        def to_bytes(token: str) -> bytes:
            if token in self._specials:
                return f"{token} ".encode()
            return bytes(
                map(_CHAR_TO_BYTE.get, token.removesuffix(self.word_end))
            ) + b" " * token.endswith(self.word_end)

        return pa.array(map(to_bytes, self.tokens.to_pylist()), pa.binary())

    def _split_any(self, chunk: str) -> list[str]:
        """Split arbitrary text into words using the Unicode tables of ``tokenizers``. Special tokens stay intact."""
        words = []
        for i, part in enumerate(re.split(f"({self._special})", chunk)):
            if i % 2:
                words.append(part)
            else:
                words += [
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                ]
        return words

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into normalised words. Chunks must not contain ASCII whitespace."""
        is_plain = pc.and_not(
            pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN),
            pc.match_substring_regex(chunks, self._special),
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        chunks = chunks.to_numpy(zero_copy_only=False)
        matches = pa.array(
            self._word_or_newline.findall("\n".join([*chunks[is_plain], ""]).lower()),
            pa.string(),
        )
        is_newline = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        words = to_list_array(
            matches.filter(~is_newline),
            np.append(0, np.flatnonzero(is_newline) - np.arange(is_plain.sum())),
        )
        return interleave(
            is_plain,
            words,
            pa.array(map(self._split_any, chunks[~is_plain]), words.type),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_to_bytes(words)
        symbols = self._inner[data]
        symbols[offsets[1:] - 1] = self._last[data[offsets[1:] - 1]]
        return symbols, offsets

    def _merge_together(self, words: pa.Array) -> pa.ListArray:
        """Apply vectorised BPE to short words. Each iteration merges every word's leftmost lowest-rank pair."""
        symbols, offsets = self._symbols(words)
        ranks = np.append(self._ranks(symbols[:-1], symbols[1:]), _NO_MERGE)[
            : len(symbols)
        ]
        ranks[offsets[1:] - 1] = _NO_MERGE
        while len(ranks) and ranks.min() < _NO_MERGE:
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < _NO_MERGE
            pos = best_pairs[can_merge] & (2**32 - 1)
            symbols[pos] = self._merged[ranks[pos]]
            symbols = np.delete(symbols, pos + 1)
            ranks = np.delete(ranks, pos + 1)
            offsets = offsets - lengths_to_offsets(can_merge)
            pos -= np.arange(len(pos))
            changed = np.concatenate([pos - 1, pos])
            ranks[changed] = self._ranks(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )
            ranks[offsets[1:] - 1] = _NO_MERGE
        return to_list_array(symbols.astype(np.int32), offsets)

    def _merge_alone(self, word: str) -> list[int]:
        """Apply BPE to one long word in O(n log n) time using a heap. Special tokens map directly to their ids."""
        if word in self._specials:
            return [self._specials[word]]
        if not self._rank_of:
            self._rank_of = {
                pair: rank for rank, pair in enumerate(self._pairs.tolist())
            }
        symbols = [*self._symbols(pa.array([word]))[0].tolist(), -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def get_rank(pos: int) -> int | None:
            return (
                self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if symbols[pos] >= 0
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(symbols))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    if (rank := get_rank(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        return [symbol for symbol in symbols if symbol >= 0]

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word from :meth:`split` to token ids by applying the BPE merges in rank order."""
        is_special = pc.is_in(words, pa.array(list(self._specials), pa.string()))
        use_fallback = pc.or_(
            is_special, pc.greater(pc.binary_length(words), MAX_WORD_BYTES)
        ).to_numpy(zero_copy_only=False)
        fallback_ids = pa.array(
            map(self._merge_alone, words.filter(use_fallback).to_pylist()),
            pa.list_(pa.int32()),
        )
        return interleave(
            use_fallback,
            fallback_ids,
            self._merge_together(words.filter(~use_fallback)),
        )
