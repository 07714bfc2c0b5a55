"""Document fingerprints from closed syncmers, computed with Spark built-in functions.

A k-mer is a window of ``k`` tokens. It is a closed syncmer if its first or last s-mer (window of
``s`` tokens) has the smallest hash of all its s-mers (Edgar, "Syncmers are more sensitive than
minimizers", 2021). Selection depends only on the k-mer, so a shared passage yields the same anchors
in both texts regardless of context. About ``2 / (k - s + 1)`` of all k-mers are selected, and every
passage of ``2k - s - 1`` tokens contains at least one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.corpus import select_id_and_text, deduplicate_by_key
from rollbook.operators.skew import salted_join

# Thai, kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED = r"\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_SPACED = rf"[^\s{_UNSPACED}]"
# Longer runs, such as base64 or minified code, are also tokenized by character, so that an edit
# leaves the surrounding tokens unchanged.
_MAX_WORD_LENGTH = 32
WORDS = rf"(?<!{_SPACED}){_SPACED}{{1,{_MAX_WORD_LENGTH}}}+(?!{_SPACED})|\S"
CHARACTERS = r"\S"


@dataclass(frozen=True)
class Syncmers:
    """Anchor selection settings. ``token`` is a regular expression applied to lowercased text."""

    k: int = 8
    s: int = 2
    token: str = WORDS

    def __post_init__(self) -> None:
        if not 1 <= self.s < self.k:
            raise ValueError(
                f"s must be at least 1 and less than k, not {self.s} and {self.k}"
            )

    def anchors(self, text: Column | str) -> Column:
        """Return a text's closed syncmers in order, as structs of token ``position`` and ``hash``.

        The text is padded on both sides so that every token is covered by an anchor, even in a
        one-word text. Leading positions can therefore be negative. Null or blank text has no
        anchors.
        """
        return self._chosen(
            text, lambda pos, kmer: struct(pos.alias("position"), kmer.alias("hash"))
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the sorted, distinct 32-bit anchor hashes as hex, or an empty string if none."""
        hashes = self._chosen(text, lambda _, kmer: shiftrightunsigned(kmer, 32))
        return array_join(transform(sort_array(array_distinct(hashes)), F.hex), " ")

    def _chosen(
        self, text: Column | str, make_anchor: Callable[[Column, Column], Column]
    ) -> Column:
        pad_length = self.k - 1 - self.s // 2
        padding = array_repeat(lit(0).cast("long"), pad_length)
        tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(self.token), 0)
        padded = concat(
            padding, transform(tokens, lambda token: xxhash64(token)), padding
        )

        def select_anchors(hashes: Column) -> Column:
            def window_starts(length: int) -> Column:
                return sequence(lit(0), size(hashes) - length)

            def is_closed_syncmer(smers: Column, pos: Column) -> Column:
                window = _window_elements(smers, pos, self.k - self.s + 1)
                return least(window[0], window[-1]) == least(*window)

            def find_syncmer_starts(smers: Column) -> Column:
                return F.filter(
                    window_starts(self.k), lambda pos: is_closed_syncmer(smers, pos)
                )

            smer_hashes = transform(
                window_starts(self.s),
                lambda pos: xxhash64(*_window_elements(hashes, pos, self.s)),
            )
            positions = _bind_once(smer_hashes, find_syncmer_starts)
            anchors = transform(
                positions,
                lambda pos: make_anchor(
                    pos - pad_length, xxhash64(*_window_elements(hashes, pos, self.k))
                ),
            )
            return when(size(hashes) > 2 * pad_length, anchors).otherwise(array())

        return _bind_once(padded, select_anchors)


def jaccard_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchors, or 1 if both are empty."""

    def jaccard(sets: Column) -> Column:
        intersection_size = size(array_intersect(sets[0], sets[1]))
        return _bind_once(
            intersection_size, lambda n: n / (size(sets[0]) + size(sets[1]) - n)
        )

    return _bind_once(array(split(fingerprint, " "), split(other, " ")), jaccard)


def compute_fingerprints(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicate and null ids."""
    return select_id_and_text(docs).select(
        "doc_id", syncmers.fingerprint("text").alias("fingerprint")
    )


def align_documents(
    docs: DataFrame, pairs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Find the aligned spans of each document pair (``doc_id``, ``other_id``).

    Each anchor of the document is matched to its first occurrence in the other. Matches are grouped
    by ``shift``, giving their count (``n_anchors``) and their ``first`` and ``last`` token
    positions in the document. Pairs with no shared anchors or an unknown id produce no rows. Pairs
    are deduplicated, and duplicate document ids resolve to the maximum text value.
    """
    texts_df = deduplicate_by_key(select_id_and_text(docs))
    pairs_df = pairs.select(
        *[col(name).cast("long") for name in ("doc_id", "other_id")]
    ).distinct()
    pair_keys = ["doc_id", "other_id"]

    def explode_anchors(id_column: str) -> DataFrame:
        with_text_df = salted_join(
            pairs_df, texts_df.toDF(id_column, "text"), id_column
        )
        return with_text_df.select(*pair_keys, inline(syncmers.anchors("text")))

    other_df = (
        explode_anchors("other_id")
        .groupBy(*pair_keys, "hash")
        .agg(F.min("position").alias("there"))
    )
    matches_df = explode_anchors("doc_id").join(other_df, [*pair_keys, "hash"])
    return matches_df.groupBy(
        *pair_keys, (col("there") - col("position")).alias("shift")
    ).agg(
        greatest(F.min("position"), lit(0)).alias("first"),
        greatest(F.max("position"), lit(0)).alias("last"),
        count("*").alias("n_anchors"),
    )


def _window_elements(values: Column, start: Column, length: int) -> list[Column]:
    return [
        values[start + offset] if offset else values[start] for offset in range(length)
    ]


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if nested lambdas reuse it."""
    return transform(array(value), lambda computed: func(computed))[0]
