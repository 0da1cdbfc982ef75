"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

A k-mer is k consecutive words. It is a closed syncmer if its first or last s-mer (s consecutive
words) has the smallest hash of all its s-mers. This depends only on the k-mer itself, so edits
elsewhere cannot add or remove it. About 2 in k - s + 1 k-mers qualify, and at least one in any
k - s consecutive k-mers, so two texts that share 2k - s - 1 consecutive words share a syncmer.

See Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers in
biological sequences" (PeerJ 2021).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.expressions import let

# Thai, Lao, kana and CJK ideographs are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|\S"
_HASH_BITS = 48


def closed_syncmers(text: Column | str, k: int = 8, s: int = 2) -> Column:
    """Return a text's closed syncmers in order, as structs of ``hash`` and ``position`` (first word index).

    The text is padded with k - 1 placeholders at each end so that text edges and short texts also
    produce syncmers; positions therefore start at 1 - k. Null or blank text gives an empty array.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k")
    smers_per_kmer = k - s + 1

    def window_starts(values: Column, width: int) -> Column:
        return F.sequence(F.lit(0), F.size(values) - width)

    def hash_window(values: Column, start: Column, width: int) -> Column:
        return F.xxhash64(*(values[start + offset] for offset in range(width)))

    def hash_smers(word_hashes: Column) -> Column:
        return F.transform(
            window_starts(word_hashes, s),
            lambda start: hash_window(word_hashes, start, s),
        )

    def select_syncmers(smers: Column) -> Column:
        def is_closed_syncmer(start: Column) -> Column:
            return F.least(smers[start], smers[start + smers_per_kmer - 1]) == F.least(
                *(smers[start + offset] for offset in range(smers_per_kmer))
            )

        def build_syncmer(start: Column) -> Column:
            kmer_hash = F.shiftrightunsigned(
                hash_window(smers, start, smers_per_kmer), 64 - _HASH_BITS
            )
            return F.struct(
                kmer_hash.alias("hash"), (start - (k - 1)).alias("position")
            )

        return F.transform(
            F.filter(window_starts(smers, smers_per_kmer), is_closed_syncmer),
            build_syncmer,
        )

    padding = F.array_repeat(F.lit(0).cast("long"), k - 1)
    word_hashes = F.transform(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )
    smers = let(F.concat(padding, word_hashes, padding), hash_smers)
    return F.when(
        F.regexp_like(text, F.lit(r"\S")), let(smers, select_syncmers)
    ).otherwise(F.array())


def format_fingerprint(syncmers: Column | str) -> Column:
    """Format syncmers as a space-separated string of ``<hex hash>@<position>`` entries."""
    entries = F.transform(
        syncmers,
        lambda syncmer: F.concat(
            F.hex(syncmer["hash"]), F.lit("@"), syncmer["position"]
        ),
    )
    return F.array_join(entries, " ")


def matches(left: Column, right: Column) -> Column:
    """Return the positions of shared syncmers as structs of ``left`` and ``right``, sorted by ``left``.

    Matches with the same position offset indicate a shared passage. A syncmer that repeats within a
    text is matched once, pairing its last occurrence on the left with its first on the right.
    """

    def tag_side(syncmers: Column, side: int) -> Column:
        return F.transform(
            syncmers,
            lambda syncmer: F.struct(
                syncmer["hash"], F.lit(side).alias("side"), syncmer["position"]
            ),
        )

    def find_pairs(merged: Column) -> Column:
        def is_match(index: Column) -> Column:
            current = F.get(merged, index)
            following = F.get(merged, index + 1)
            return (current["hash"] == following["hash"]) & (
                current["side"] < following["side"]
            )

        def build_pair(index: Column) -> Column:
            return F.struct(
                merged[index]["position"].alias("left"),
                merged[index + 1]["position"].alias("right"),
            )

        return F.sort_array(
            F.transform(
                F.filter(F.sequence(F.lit(0), F.size(merged)), is_match), build_pair
            )
        )

    return let(
        F.sort_array(F.concat(tag_side(left, 0), tag_side(right, 1))), find_pairs
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, ignoring position, or 1 if both are empty."""
    intersection_size, union_size = (
        F.size(set_op(left["hash"], right["hash"]))
        for set_op in (F.array_intersect, F.array_union)
    )
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def fingerprint(
    docs: DataFrame, text: str = "text", into: str = "anchors", k: int = 8, s: int = 2
) -> DataFrame:
    """Add the :func:`closed_syncmers` of each full text as the column ``into``.

    Texts with the same words have the same fingerprint, regardless of whitespace. Null is treated
    as empty, and duplicate rows are fingerprinted independently.
    """
    return docs.withColumn(into, closed_syncmers(text, k, s))
