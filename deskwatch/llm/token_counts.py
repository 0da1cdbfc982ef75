"""Token counting with a tokenizer library, without holding all of a text's tokens in memory.

Texts are encoded in batches of similar byte size, and the UDF returns only the counts. Long texts
are first split at boundaries that no token can span, so the chunk counts sum to the exact total.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from deskwatch.llm.batches import slice_by_bytes
from deskwatch.llm.frames import text_udf, with_struct_fields

_BYTES_PER_CALL = 2**18
_SPACE_SYMBOL = "▁"


def _disable_dummy_prefix(model: bytes) -> tuple[bytes, str]:
    """Return the SentencePiece model with its dummy prefix disabled, and the prefix it used to add."""
    proto = ModelProto.FromString(model)
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    normalizes_text = (
        normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    )
    is_byte_fallback_bpe = (
        trainer.model_type == TrainerSpec.BPE and trainer.byte_fallback
    )
    if (
        normalizes_text
        or not is_byte_fallback_bpe
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "safe boundaries are known only for BPE models with byte fallback that don't rewrite text"
        )
    dummy_prefix = " " if normalizer.add_dummy_prefix else ""
    normalizer.add_dummy_prefix = False
    return proto.SerializeToString(), dummy_prefix


def _require_byte_level(model: bytes) -> str:
    spec = json.loads(model)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    has_whitespace_token = any(
        token["rstrip"] or " " in token["content"] for token in spec["added_tokens"]
    )
    if (
        spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or has_whitespace_token
    ):
        raise ValueError(
            "safe boundaries are known only for byte-level tokenizers that don't rewrite text"
        )
    return model.decode()


class _SentencePieceEncoder:
    """SentencePiece encoder. It is safe to split between characters that are never adjacent in a vocabulary piece."""

    def __init__(self, model: bytes, lead: str):
        self.lead = lead
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self._pairs = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }

    def next_cut(self, text: str, position: int) -> int:
        while (
            position < len(text)
            and text[position - 1 : position + 1].replace(" ", _SPACE_SYMBOL)
            in self._pairs
        ):
            position += 1
        return position

    def lengths(self, chunks: list[str]) -> list[int]:
        return list(map(len, self._model.encode(chunks, num_threads=1)))


class _ByteLevelEncoder:
    """Byte-level encoder. It is safe to split before a space that ends a word, where the pre-tokenizer starts a new match."""

    lead = ""
    _WORD_END = re.compile(r"(?<=\S) ")

    def __init__(self, model: str):
        self._model = Tokenizer.from_str(model)
        self._model.no_truncation()
        self._model.no_padding()

    def next_cut(self, text: str, position: int) -> int:
        match = self._WORD_END.search(text, position)
        return match.start() if match else len(text)

    def lengths(self, chunks: list[str]) -> list[int]:
        return list(
            map(len, self._model.encode_batch_fast(chunks, add_special_tokens=False))
        )


def _split_into_chunks(
    encoder: _SentencePieceEncoder | _ByteLevelEncoder,
    text: str | None,
    piece_chars: int,
) -> Iterator[str]:
    text = encoder.lead + text if text else ""
    start = 0
    while start < len(text):
        end = encoder.next_cut(text, start + piece_chars)
        yield text[start:end]
        start = end


def _count_batch_tokens(
    encoder: _SentencePieceEncoder | _ByteLevelEncoder,
    texts: pa.Array,
    piece_chars: int,
) -> np.ndarray:
    chunks_per_text = pa.array(
        [
            list(_split_into_chunks(encoder, text, piece_chars))
            for text in texts.to_pylist()
        ],
        pa.list_(pa.string()),
    )
    chunks = chunks_per_text.flatten()
    text_ids = chunks_per_text.value_parent_indices().to_numpy()
    counts = np.zeros(len(texts), np.int64)
    for batch_slice in slice_by_bytes(chunks, _BYTES_PER_CALL):
        np.add.at(
            counts,
            text_ids[batch_slice],
            encoder.lengths(chunks[batch_slice].to_pylist()),
        )
    return counts


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    text: str = "text",
    piece_chars: int = 2048,
) -> DataFrame:
    """Add ``n_tokens``, the tokenizer's count for the full text with no special tokens added.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a byte-level ``.json``, and is read only on
    the driver. ``piece_chars`` is the target chunk size, which bounds memory use and never affects
    the count; a span with no safe boundary is not split. Null and empty texts have 0 tokens, and
    duplicate rows are counted independently.
    """
    model = Path(tokenizer_file).read_bytes()
    if Path(tokenizer_file).suffix == ".json":
        encoder_cls, encoder_args = _ByteLevelEncoder, (_require_byte_level(model),)
    else:
        encoder_cls, encoder_args = _SentencePieceEncoder, _disable_dummy_prefix(model)

    def make_token_counter():
        encoder = encoder_cls(*encoder_args)
        return lambda texts: pa.StructArray.from_arrays(
            [_count_batch_tokens(encoder, texts, piece_chars)], ["n_tokens"]
        )

    return with_struct_fields(
        docs, text_udf(make_token_counter, "struct<n_tokens: long>")(text)
    )
