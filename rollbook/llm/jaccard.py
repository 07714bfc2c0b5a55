"""Exact Jaccard similarity self-join on word shingles, using prefix filtering.

When all sets are sorted in the same order, rarest shingle first, two similar sets must share a
shingle in their prefixes. Sets are joined on those prefixes; length, positional and suffix filters
prune most candidates, and each remaining pair is verified once (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008).

Before the join, documents with identical sets are collapsed into one equivalence class. Sets whose
prefix shingles occur nowhere else are skipped, since they cannot match. Shingles are compared by
their 64-bit hashes.

A document with null text or no words matches nothing. Rows with a null ``doc_id`` are dropped, and
the rest are deduplicated by id, keeping the greatest text. Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from rollbook.llm.batches import Batches, map_batches, sizes_to_offsets, slice_by_size
from rollbook.llm.corpus import select_id_and_text, deduplicate_by_key
from rollbook.llm.shingles import set_summaries, shingle_sets
from rollbook.operators.forests import explode_edge_directions, components
from rollbook.operators.skew import (
    grid_join,
    find_hot_keys,
    salted_join,
    with_group_totals,
)
from rollbook.workspace import materialize, short_lived_shuffles

# Number of hash buckets in which the suffix filter compares the shingle counts of two suffixes.
_SUFFIX_RANGES = 32
_SHINGLES_PER_SLICE = 1 << 18
_PAIR_KEY = ["doc_id", "other_id"]

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class JaccardSettings:
    """Shingle length (``words``) and minimum Jaccard similarity for a match (``threshold``)."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                f"no similarity has {self.words} words and threshold {self.threshold}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def covers(self, overlap: Counts, size: Counts) -> Counts:
        """Return whether a set of ``size`` can meet the threshold with this ``overlap``."""
        return overlap * self.ratio.denominator >= size * self.ratio.numerator

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return self.covers(overlap, size + other_size - overlap)


class SimilarityGraph(NamedTuple):
    """All similar pairs, with identical shingle sets collapsed into equivalence classes.

    ``members`` has every ``doc_id`` with ``n_shingles`` and ``class_id``, the smallest id with the
    same set. ``pairs`` has two class ids, ``doc_id`` less than ``other_id``, and their ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: JaccardSettings = JaccardSettings()
) -> SimilarityGraph:
    """Find all similar pairs of distinct sets. Output is quadratic in near-duplicate group size."""
    with short_lived_shuffles(docs.sparkSession):
        members, sets, prefixes = _build_prefix_index(docs, similarity)
        entries = prefixes.withColumn("side", lit(0))
        candidates = _join_candidates(entries, entries, similarity)
        return SimilarityGraph(members, _verified(candidates, sets, similarity))


def count_links(links: SimilarityGraph) -> DataFrame:
    """Return the members with ``n_links``, the number of other documents similar to each.

    Sums the sizes of the document's own and adjacent classes, minus the document itself, so exact
    duplicates are never expanded into pairs.
    """
    members = materialize(links.members)
    sizes = members.groupBy("class_id").count()
    edges = (
        links.pairs.select(_PAIR_KEY)
        .toDF("node", "other")
        .select(explode_edge_directions())
    )
    neighbor_sizes = salted_join(edges, sizes.toDF("other", "count"), "other").select(
        "node", "count"
    )
    totals = (
        sizes.union(neighbor_sizes)
        .groupBy("class_id")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    return salted_join(members, totals, "class_id").select(*members.columns, "n_links")


def near_duplicate_groups(
    docs: DataFrame, similarity: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    The groups are the connected components of the full similarity graph, but pairs that are already
    connected are skipped. The first pass compares each set only with the leader of each of its
    prefix shingles, which connects a large group of near duplicates in linear work. The second pass
    runs the full join between different groups.
    """
    with short_lived_shuffles(docs.sparkSession):
        members, sets, prefixes = _build_prefix_index(docs, similarity)
        leader_pairs = _leader_candidates(prefixes, similarity)
        groups = components(_verified(leader_pairs, sets, similarity).select(_PAIR_KEY))
        new_pairs = _cross_group_candidates(prefixes, groups, similarity).join(
            leader_pairs, _PAIR_KEY, "left_anti"
        )
        cross_edges = _verified(materialize(new_pairs), sets, similarity)
        grouped = _relabel_with_components(
            members.withColumnRenamed("class_id", "group"), "group", groups
        )
        if not cross_edges.isEmpty():
            group_edges = _relabel_with_components(
                _relabel_with_components(cross_edges, "doc_id", groups),
                "other_id",
                groups,
            )
            grouped = _relabel_with_components(
                materialize(grouped), "group", components(group_edges.select(_PAIR_KEY))
            )
    return grouped.select("doc_id", "n_shingles", col("group").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, with all its columns."""
    groups = near_duplicate_groups(docs, similarity)
    duplicate_ids = materialize(
        groups.where(col("doc_id") != col("component_id")).select("doc_id")
    )
    deduped = deduplicate_by_key(docs)
    return deduped.join(
        duplicate_ids, deduped["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_prefix_index(
    docs: DataFrame, similarity: JaccardSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the members of all classes, the sets that could have a match, and their prefixes."""
    texts = deduplicate_by_key(select_id_and_text(docs))
    digests = materialize(set_summaries(texts, similarity.words))
    size = col("size")
    min_id = F.min("doc_id").alias("first")
    members = with_group_totals(digests, "digest", min_id).select(
        "doc_id",
        size.alias("n_shingles"),
        when(size > 0, col("first")).otherwise(col("doc_id")).alias("class_id"),
    )
    n_unshared = F.min("private").alias("private")
    classes = (
        digests.where(size > 0)
        .groupBy("digest", "size")
        .agg(min_id.alias("doc_id"), n_unshared)
    )
    candidates = classes.where(similarity.covers(size - col("private"), size))
    candidate_texts = texts.join(
        materialize(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    sets = _sort_shingles_by_frequency(
        materialize(shingle_sets(candidate_texts, similarity.words)), similarity
    )
    schema = "shingle long, doc_id long, size long, rest long, suffix array<int>"
    return (
        members,
        sets,
        materialize(map_batches(sets, partial(_extract_prefixes, similarity), schema)),
    )


def _sort_shingles_by_frequency(
    sets: DataFrame, similarity: JaccardSettings
) -> DataFrame:
    """Return ``doc_id``, ``size`` and the ``shared`` shingles by ascending document frequency.

    Shingles unique to one set would sort first, but are dropped because they cannot match.
    """
    postings = sets.select(
        "doc_id",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    doc_frequencies = postings.groupBy("shingle").count().where("count > 1")
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    ranked = salted_join(postings, doc_frequencies, "shingle").repartition("doc_id")
    ranked = ranked.groupBy("doc_id", "size").agg(sorted_shingles.alias("shared"))
    can_match = similarity.covers(F.size("shared").cast("long"), col("size"))
    return materialize(ranked.where(can_match))


def _extract_prefixes(similarity: JaccardSettings, batches: Batches) -> Batches:
    """Yield each prefix ``shingle`` with the length and bucket counts of the suffix it starts."""
    for batch in batches:
        for row_slice in slice_by_size(batch["size"].to_numpy(), _SHINGLES_PER_SLICE):
            sets = batch[row_slice]
            shingles = sets["shared"].flatten().to_numpy()
            lengths = sets["shared"].value_lengths().to_numpy()
            set_indices = np.repeat(np.arange(len(sets)), lengths)
            remaining = sizes_to_offsets(lengths)[set_indices + 1] - np.arange(
                len(shingles)
            )
            prefix_pos = np.flatnonzero(
                similarity.covers(remaining, sets["size"].to_numpy()[set_indices])
            )
            buckets = (shingles % _SUFFIX_RANGES).astype(np.uint8)
            suffix_counts = np.empty((len(prefix_pos), _SUFFIX_RANGES), np.int32)
            for bucket in range(_SUFFIX_RANGES):
                cum_counts = sizes_to_offsets(buckets == bucket)
                suffix_counts[:, bucket] = (
                    cum_counts[prefix_pos + remaining[prefix_pos]]
                    - cum_counts[prefix_pos]
                )
            offsets = np.arange(len(prefix_pos) + 1) * _SUFFIX_RANGES
            yield pa.record_batch(
                {
                    "shingle": shingles[prefix_pos],
                    "doc_id": sets["doc_id"].take(set_indices[prefix_pos]),
                    "size": sets["size"].take(set_indices[prefix_pos]),
                    "rest": remaining[prefix_pos],
                    "suffix": pa.ListArray.from_arrays(offsets, suffix_counts.ravel()),
                }
            )


def _leader_candidates(prefixes: DataFrame, similarity: JaccardSettings) -> DataFrame:
    """Pair the sets sharing a prefix shingle with its leader, the set where it appears earliest."""
    entry = struct("doc_id", "size", "rest", "suffix").alias("other")
    leader = F.min(struct(col("size") - col("rest"), entry))["other"].alias("other")
    joined = with_group_totals(prefixes, "shingle", leader)
    return materialize(
        _filter_candidates(
            joined.where(col("doc_id") != col("other.doc_id")), similarity
        )
    )


def _cross_group_candidates(
    prefixes: DataFrame, groups: DataFrame, similarity: JaccardSettings
) -> DataFrame:
    """Return the candidate pairs whose sets belong to different groups.

    For each shingle, the largest group is indexed under its own ``side``, which only other groups
    probe. This avoids ever generating the pairs within that group.
    """
    grouped = _relabel_with_components(
        prefixes.withColumn("group", col("doc_id")), "group", groups
    )
    multi_group_shingles = (
        grouped.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "group"))["group"].alias("largest"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    entries = salted_join(
        grouped, multi_group_shingles, "shingle", hot=find_hot_keys(prefixes, "shingle")
    )
    entries = materialize(entries.withColumn("side", expr("int(group = largest)")))
    probes = entries.withColumn("side", explode(sequence(lit(0), 1 - col("side"))))
    return _join_candidates(probes, entries, similarity, apart="group")


def _join_candidates(
    probes: DataFrame,
    entries: DataFrame,
    similarity: JaccardSettings,
    apart: str = "doc_id",
) -> DataFrame:
    """Join on ``shingle`` and ``side``. The larger set probes, so a shorter prefix is indexed."""
    join_keys = ["shingle", "side"]
    size = col("size")
    indexed = entries.where(similarity.holds(col("rest"), size, size))
    entry = struct("doc_id", "size", "rest", "suffix", col(apart).alias("apart"))
    joined = grid_join(
        probes,
        indexed.select(*join_keys, entry.alias("other")),
        join_keys,
        hot_left=find_hot_keys(probes, join_keys),
        hot_right=find_hot_keys(indexed, join_keys),
    )
    probe_is_larger = struct("size", "doc_id") > struct("other.size", "other.doc_id")
    candidates = joined.where(probe_is_larger & (col(apart) != col("other.apart")))
    return materialize(_filter_candidates(candidates, similarity))


def _filter_candidates(candidates: DataFrame, similarity: JaccardSettings) -> DataFrame:
    """Return the distinct pairs that pass the length, positional and suffix filters on any shingle.

    A similar pair always passes on its first shared shingle, since none of the overlap precedes it.
    """
    size, other = col("size"), col("other")
    length_bound = least(size, other["size"])
    position_bound = least("rest", other["rest"])
    bucket_bounds = [
        least(col("suffix")[n], other["suffix"][n]) for n in range(_SUFFIX_RANGES)
    ]
    for max_overlap in (length_bound, position_bound, sum(bucket_bounds).cast("long")):
        candidates = candidates.where(
            similarity.holds(max_overlap, size, other["size"])
        )
    ids = (col("doc_id"), other["doc_id"])
    return candidates.select(
        least(*ids).alias("doc_id"), greatest(*ids).alias("other_id")
    ).distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardSettings
) -> DataFrame:
    other_sets = sets.toDF("other_id", "other_size", "other_shared")
    with_other_set = salted_join(pairs, other_sets, "other_id")
    with_both_sets = salted_join(
        with_other_set, sets, "doc_id", hot=find_hot_keys(pairs, "doc_id")
    )
    overlap_expr = (
        F.size(array_intersect("shared", "other_shared")).cast("long").alias("overlap")
    )
    # Materialize before filtering, or Spark would recompute the intersection for each reference.
    overlaps = materialize(
        with_both_sets.select(*_PAIR_KEY, "size", "other_size", overlap_expr)
    )
    overlap, size, other_size = map(col, ("overlap", "size", "other_size"))
    matches = overlaps.where(similarity.holds(overlap, size, other_size))
    return matches.select(
        *_PAIR_KEY, (overlap / (size + other_size - overlap)).alias("jaccard")
    )


def _relabel_with_components(
    rows: DataFrame, column: str, groups: DataFrame
) -> DataFrame:
    """Replace each id in ``column`` with its component id, leaving unmatched ids unchanged."""
    joined = salted_join(rows, groups.toDF(column, "component"), column, "left")
    return joined.withColumn(column, coalesce("component", column)).drop("component")
