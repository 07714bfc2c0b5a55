"""Near-duplicate detection with SimHash.

Texts that share most shingles have fingerprints a small Hamming distance apart. Each of the 64 bits
is a majority vote over the shingle hashes (Charikar, "Similarity Estimation Techniques from
Rounding Algorithms", 2002). Texts are read once and never shuffled. Fingerprints are deduplicated
before ``anchors`` pairs them, so a group of exact duplicates costs no more than a single document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, conv, lower, lpad

from rollbook.llm.anchors import find_near_matches, find_near_pairs
from rollbook.llm.batches import Batches, map_batches, run_starts, slice_text_batches
from rollbook.llm.corpus import (
    select_id_and_text,
    ensure_parallelism,
    deduplicate_by_key,
)
from rollbook.operators.forests import components
from rollbook.operators.skew import salted_join, with_group_totals
from rollbook.workspace import materialize, short_lived_shuffles

_BATCH_BYTES = 4 << 20
# Votes are summed in the four 16-bit lanes of a long, so slices stay below 2**16 to avoid overflow.
_SHINGLES_PER_SLICE = 1 << 15
_LANE_BITS = 16
_LANE_LOW_BIT_MASK = np.uint64(0x0001_0001_0001_0001)
_LINK_COLUMNS = ["fingerprint", "other"]


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: ``words`` is the shingle width and ``seed`` is the XXH64 seed.

    Two fingerprints are linked if their Hamming distance is at most ``max_distance``.
    """

    words: int = 5
    max_distance: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.words < 1:
            raise ValueError("a shingle needs a word")


def compute_fingerprints(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id`` and the ``fingerprint`` of its full text as a long.

    Texts are ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts,
    and a bit is set only by a strict majority. A text shorter than the shingle width forms a single
    shingle. Null or blank text has fingerprint 0.
    """
    texts_df = ensure_parallelism(select_id_and_text(docs))
    return map_batches(
        texts_df,
        partial(_fingerprint_batches, settings),
        "doc_id long, fingerprint long",
    )


def simhash_groups(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    A group is a connected component of linked fingerprints. Its ``component_id`` is its smallest
    document id, or null if all its ids are null. Texts without words are duplicates of each other.
    Every row is returned, including those with duplicate or null ids. Other columns are ignored,
    and empty input gives empty output.
    """
    with short_lived_shuffles(docs.sparkSession):
        fingerprints_df = materialize(compute_fingerprints(docs, settings))
        distinct_df = _group_by_fingerprint(fingerprints_df)
        return _assign_component_ids(
            fingerprints_df,
            distinct_df,
            find_near_pairs(distinct_df, settings.max_distance),
        )


def update_simhash_groups(
    existing_groups: DataFrame, docs: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Incrementally update a ``simhash_groups`` result with new ``docs``.

    ``existing_groups`` must have been computed with the same settings and be cheap to scan. The
    original texts are not needed, and only new fingerprints are replicated to anchors. A new
    document may merge two existing groups or lower a group's id. All rows of both inputs are
    returned, even if one is empty or their ids overlap. Other columns are ignored.
    """
    with short_lived_shuffles(docs.sparkSession):
        new_df = materialize(compute_fingerprints(docs, settings))
        fingerprints_df = existing_groups.select(new_df.columns).union(new_df)
        distinct_df = _group_by_fingerprint(fingerprints_df)
        # Groups with a null component id are indistinguishable, so their edges are recomputed.
        known_df = materialize(
            existing_groups.select("fingerprint", "component_id").dropna().distinct()
        )
        probes_df = materialize(distinct_df.join(known_df, "fingerprint", "left_anti"))
        known_edges_df = with_group_totals(
            known_df, "component_id", F.min("fingerprint").alias("other")
        )
        new_edges_df = find_near_matches(probes_df, distinct_df, settings.max_distance)
        return _assign_component_ids(
            fingerprints_df,
            distinct_df,
            known_edges_df.select(_LINK_COLUMNS).union(
                new_edges_df.select(_LINK_COLUMNS)
            ),
        )


def drop_simhash_duplicates(
    docs: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with a null id are dropped. Rows that share an id are first deduplicated to the one with
    the maximum text value.
    """
    docs = deduplicate_by_key(docs)
    duplicates_df = simhash_groups(docs, settings).where(
        col("doc_id") != col("component_id")
    )
    return docs.join(
        materialize(duplicates_df.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), 16, "0"))


def from_hex(digits: Column | str) -> Column:
    """Parse a fingerprint formatted by ``to_hex``."""
    return conv(digits, 16, -10).cast("long")


def _group_by_fingerprint(fingerprints_df: DataFrame) -> DataFrame:
    return materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )


def _assign_component_ids(
    fingerprints_df: DataFrame, distinct_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Label each row with the smallest document id in its fingerprint's connected component."""
    components_df = components(edges_df.select(_LINK_COLUMNS)).toDF(
        "fingerprint", "component"
    )
    grouped_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    min_ids_df = with_group_totals(
        grouped_df, "component", F.min("first_id").alias("component_id")
    )
    labels_df = materialize(min_ids_df.select("fingerprint", "component_id"))
    labelled_df = salted_join(fingerprints_df, labels_df, "fingerprint")
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def _fingerprint_batches(settings: SimHash, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, _BATCH_BYTES):
        votes, shingle_counts = _count_bit_votes(batch["text"], settings)
        bits = np.packbits(
            2 * votes > shingle_counts[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": bits.view("<i8").ravel()}
        )


def _count_bit_votes(
    texts: pa.Array, settings: SimHash
) -> tuple[np.ndarray, np.ndarray]:
    """For each text, count the shingle hashes with each bit set and the total shingles."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(non_empty).cast(pa.large_binary())
    text_idx = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
    ends = np.cumsum(np.bincount(text_idx, minlength=len(texts)))
    starts = np.flatnonzero(
        (np.arange(len(text_idx)) + settings.words <= ends[text_idx])
        | run_starts(text_idx)
    )
    votes = np.zeros((len(texts), 64), np.int64)
    separator = pa.scalar(b" ", pa.large_binary())
    for offset in range(0, len(starts), _SHINGLES_PER_SLICE):
        slice_starts = starts[offset : offset + _SHINGLES_PER_SLICE]
        slice_text_idx = text_idx[slice_starts]
        shingle_words = [
            words.take(
                pa.array(
                    slice_starts + step,
                    mask=slice_starts + step >= ends[slice_text_idx],
                )
            )
            for step in range(settings.words)
        ]
        shingles = pc.binary_join_element_wise(
            *shingle_words, separator, null_handling="skip"
        )
        digests = map(
            xxhash.xxh64_intdigest,
            shingles.to_numpy(zero_copy_only=False),
            repeat(settings.seed),
        )
        hashes = np.fromiter(digests, np.uint64, len(slice_starts))
        runs = np.flatnonzero(run_starts(slice_text_idx))
        for bit in range(_LANE_BITS):
            lanes = np.add.reduceat(hashes >> bit & _LANE_LOW_BIT_MASK, runs)
            votes[slice_text_idx[runs], bit::_LANE_BITS] += (
                lanes.astype("<u8").view("<u2").reshape(-1, 4)
            )
    return votes, np.bincount(text_idx[starts], minlength=len(texts))
