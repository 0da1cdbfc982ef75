"""Byte-pair encoding (BPE) and decoding, with a precomputed lexicon of frequent words.

Spark counts the words in the corpus. The most frequent are encoded once and compiled with their
token ids into a minimal finite-state transducer, which each executor memory-maps. Encoding looks
words up in this lexicon and applies BPE merges only on a miss, so the token ids match the
tokenizer's exactly regardless of the lexicon's contents.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.batches import (
    WordBatch,
    to_binary_array,
    lengths_to_offsets,
    distinct,
    interleave,
    to_list_array,
)
from deskwatch.llm.bpe_model import WordBpe
from deskwatch.llm.frames import (
    map_with_read_ahead,
    map_texts,
    text_udf,
    with_struct_fields,
)
from deskwatch.llm.lexicon import MAX_WORD_BYTES, Lexicon, compile_lexicon
from deskwatch.workspace import HadoopFileSystem, work_folder


def build_lexicon(
    docs: DataFrame,
    model: WordBpe,
    text: str = "text",
    most_words: int = 100_000,
    folder: str | None = None,
) -> str:
    """Compile the ``most_words`` most frequent words into a new lexicon file and return its path.

    If ``folder`` is not given, the file is written to the shared work directory and lasts for the
    lifetime of the application.
    """

    def count_chunks(texts: pa.Array) -> dict:
        chunks, chunk_idx = WordBatch(texts).distinct()
        return {"chunk": chunks.cast(pa.string()), "count": np.bincount(chunk_idx)}

    def count_words(chunks: pa.Array, counts: pa.Array) -> dict:
        chunk_words = model.split(chunks)
        return {
            "word": chunk_words.flatten(),
            "count": counts.take(chunk_words.value_parent_indices()),
        }

    # Aggregate whitespace-delimited chunks first, so each distinct chunk is split into words only once.
    chunks = (
        map_texts(docs.select(text), count_chunks, "chunk string, count long")
        .groupBy("chunk")
        .sum("count")
    )
    counts = map_texts(chunks, count_words, "word string, count long").where(
        F.octet_length("word") <= MAX_WORD_BYTES
    )
    totals = counts.groupBy("word").agg(F.sum("count").alias("count"))
    top_words = (
        totals.orderBy(F.desc("count"), "word")
        .limit(most_words)
        .toArrow()["word"]
        .combine_chunks()
    )
    entries = dict(
        zip(
            top_words.cast(pa.binary()).to_pylist(),
            map(tuple, model.merge(top_words).to_pylist()),
        )
    )
    # SparkFiles resolves files by base name, so each lexicon needs a unique file name.
    path = f"{folder or work_folder(docs.sparkSession, 'lexicon')}/{uuid.uuid4().hex}.lexicon"
    HadoopFileSystem(docs.sparkSession, path).publish(path, compile_lexicon(entries))
    return path


def _concat_selected(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by each segment of ``indices``, returning one list per segment."""
    selected = lists.take(indices)
    return to_list_array(selected.values, selected.offsets.to_numpy()[offsets])


def _make_encoder(
    model: WordBpe, lexicon_path: str
) -> Callable[[pa.Array], pa.ListArray]:
    lexicon = Lexicon(SparkFiles.get(lexicon_path.rpartition("/")[2]))

    def encode_batch(texts: pa.Array) -> pa.ListArray:
        chunk_batch = WordBatch(texts)
        chunks, chunk_idx = chunk_batch.distinct()
        chunk_words = model.split(chunks)
        words, word_idx = distinct(chunk_words.flatten())
        ids, counts = lexicon.look_up(words)
        found = counts > 0
        ids_by_word = interleave(
            found,
            to_list_array(ids, lengths_to_offsets(counts[found])),
            model.merge(words.filter(~found)),
        )
        return _concat_selected(
            _concat_selected(ids_by_word, word_idx, chunk_words.offsets.to_numpy()),
            chunk_idx,
            chunk_batch.bounds,
        )

    return encode_batch


def _sha256(values: pa.Array) -> list[str]:
    return [
        hashlib.sha256(data).hexdigest()
        for data in values.cast(pa.large_binary()).to_pylist()
    ]


def encode(
    docs: DataFrame,
    model: WordBpe,
    lexicon_path: str,
    text: str = "text",
    *,
    digests: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, without truncating texts or adding special tokens.

    If ``digests`` is set, also decode the ids in the same pass and add ``ids_sha256`` (computed over
    little-endian 32-bit integers) and ``decoded_sha256``, so two runs can be compared cheaply.

    Special tokens that appear literally in a text are mapped to their ids. Null, empty and blank
    texts produce no ids. Duplicate rows are encoded independently.
    """
    docs.sparkSession.sparkContext.addFile(lexicon_path)

    def make_tokenize_func():
        encode_batch = _make_encoder(model, lexicon_path)
        decode_batch = _make_decoder(model)

        def tokenize(texts: pa.Array) -> pa.StructArray:
            ids = encode_batch(texts)
            fields = {
                "token_ids": ids,
                "n_tokens": ids.value_lengths().to_numpy().astype(np.int64),
            }
            if digests:
                packed_ids = to_binary_array(
                    ids.flatten().to_numpy().astype("<u4"), 4 * fields["n_tokens"]
                )
                fields |= {
                    "ids_sha256": _sha256(packed_ids),
                    "decoded_sha256": _sha256(decode_batch(ids)),
                }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return tokenize

    schema = (
        "token_ids array<int>, n_tokens long"
        + ", ids_sha256 string, decoded_sha256 string" * digests
    )
    return with_struct_fields(docs, text_udf(make_tokenize_func, schema)(text))


def _make_decoder(
    model: WordBpe, readable: bool = False
) -> Callable[[pa.ListArray], pa.Array]:
    tokens, separator = (model.token_bytes(), b"") if readable else (model.tokens, " ")

    def decode_batch(batch: pa.ListArray) -> pa.Array:
        flat_ids = batch.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(tokens))
        offsets = lengths_to_offsets(is_valid)[
            lengths_to_offsets(batch.value_lengths().fill_null(0))
        ]
        texts = pc.binary_join(
            to_list_array(tokens.take(flat_ids[is_valid]), offsets), separator
        )
        if readable:
            decoded = (
                data.removesuffix(b" ").decode(errors="replace")
                for data in texts.to_pylist()
            )
            texts = pa.array(decoded, pa.string())
        return pc.if_else(batch.is_null(), None, texts)

    return decode_batch


def decode(ids: Column | str, model: WordBpe, readable: bool = False) -> Column:
    """Decode an array of token ids to text. Null arrays return null; null and out-of-vocabulary ids are skipped.

    By default, the output matches ``Tokenizer.decode`` for a tokenizer without a decoder: raw
    vocabulary tokens joined by spaces. If ``readable`` is set, return the normalised words joined
    by spaces instead.
    """
    decode_batch = _make_decoder(model, readable)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map_with_read_ahead(batches, lambda batch: [decode_batch(batch)])

    return F.arrow_udf(decode_batches, "string")(ids)
