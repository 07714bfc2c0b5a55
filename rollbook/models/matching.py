"""Unsupervised probabilistic record linkage for detecting duplicate contacts.

Candidate pairs are compared on name, email, address and shared activities. A latent class model
(Fellegi-Sunter, with Winkler's third class for households) is fitted to the frequencies of the
agreement patterns.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    arrays_overlap,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollbook.functions.text import match_key, postal_area
from rollbook.operators.similarity import find_pairs_within_two_edits
from rollbook.operators.skew import (
    grid_join,
    find_hot_keys,
    salted_join,
    with_group_totals,
)
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import materialize, materialize_with_metrics

_PAIR_KEYS = ["contact_id", "other_id"]
_ATTRIBUTE_KEYS = ["kind", "value"]

# Prior probability of each agreement level per latent class: (same person, household, strangers).
# These initialise EM and only determine the result where data is sparse.
_INITIAL_LEVEL_PROBS = {
    "name": {
        "same": (0.60, 0.001, 1e-6),
        "close": (0.37, 0.009, 1e-5),
        "different": (0.01, 0.96, 0.98),
        "unknown": (0.02, 0.03, 0.02),
    },
    "email": {
        "same": (0.48, 0.10, 1e-9),
        "common": (0.02, 0.01, 1e-9),
        "none": (0.50, 0.89, 1.0),
    },
    "address": {
        "same_home": (0.50, 0.98, 1e-8),
        "same_area": (0.10, 0.01, 0.02),
        "none": (0.40, 0.01, 0.98),
    },
    "activities": {"shared": (0.10, 0.10, 0.05), "none": (0.90, 0.90, 0.95)},
}
# Agreement patterns for pairs that share exactly one kind of attribute.
_SINGLE_ATTRIBUTE_PATTERNS = {
    "name": ("same", "none", "none", "none"),
    "common": ("different", "common", "none", "none"),
    "home": ("different", "none", "same_home", "none"),
}
_PRIOR_WEIGHT = 20
_SAME_PERSON, _HOUSEHOLD, _STRANGERS = range(3)
_EM_ITERATIONS = 100


def learned_contact_matching(
    spark: SparkSession,
    data: TableSource,
    rare_holders: int = 10,
    listed_holders: int = 64,
) -> DataFrame:
    """Return candidate duplicates with agreement levels and match probability ``p_same_person``.

    Scores every pair that shares a name, email or home address, however frequent the value, and
    every pair with similar names in the same postal area. An email shared by more than
    ``rare_holders`` contacts is weak evidence, so it gets its own level with a learned weight.

    Blocks of more than ``listed_holders`` contacts with the same attributes are scored as a whole:
    one row per member, with ``class_id`` and ``class_size`` set and ``other_id`` null. A pair with
    no row of its own has exactly the agreement pattern of the most specific block containing both.
    """
    if listed_holders < rare_holders:
        raise ValueError("listed_holders must be at least rare_holders")
    tables = Tables.of(spark, data)
    names = tables.contacts.select("contact_id", match_key("sort_name").alias("name"))
    kind, holders = col("kind"), col("holders")
    is_large_block = (kind != "area") & (holders > listed_holders)
    adjusted_kind = when(
        (kind == "email") & (holders > rare_holders), "common"
    ).otherwise(kind)
    attributes, metrics = materialize_with_metrics(
        _find_shared_attributes(tables, names).withColumn("kind", adjusted_kind),
        crowded=array_join(collect_set(when(is_large_block, kind)), " "),
        **{
            k: F.sum(when(kind == k, (holders - 1) / 2))
            for k in _SINGLE_ATTRIBUTE_PATTERNS
        },
    )
    pairs = _generate_candidate_pairs(attributes.where(~is_large_block), names)
    large_blocks = None
    if metrics["crowded"]:
        large_blocks, extra_pairs = _split_large_blocks(
            tables, attributes.where(is_large_block), attributes, names, listed_holders
        )
        pairs = pairs.union(extra_pairs)
    comparisons = materialize(
        _compare_pairs(tables, materialize(pairs.distinct()), names, attributes)
    )

    # Safe to collect: one row per combination of agreement levels, so at most 72 rows.
    explicit_counts = {
        row[:-1]: row[-1]
        for row in comparisons.groupBy(*_INITIAL_LEVEL_PROBS).count().collect()
    }
    total_pairs = math.comb(names.count(), 2)
    pattern_counts = _add_implicit_pair_counts(
        explicit_counts,
        {k: metrics[k] for k in metrics["crowded"].split()},
        total_pairs,
    )
    class_priors, level_probs = fit_match_classes(
        pattern_counts, total_pairs, (metrics["common"] or 0) / max(total_pairs, 1)
    )

    comparisons = comparisons.withColumns(
        dict.fromkeys(["class_id", "class_size"], lit(None).cast("long"))
    )
    if large_blocks is not None:
        name_level = when(array_contains("kinds", "name"), "same").otherwise(
            "different"
        )
        block_comparisons = large_blocks.withColumns(
            {"name": name_level, **_agreement_levels()}
        ).drop("kinds")
        comparisons = comparisons.unionByName(
            block_comparisons, allowMissingColumns=True
        )
    return comparisons.withColumn(
        "p_same_person", _posterior(class_priors, level_probs)
    )


def fit_match_classes(
    pattern_counts: Mapping[tuple[str, ...], int],
    total_pairs: int,
    common_email_share: float,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Estimate class priors and per-class level probabilities by expectation maximisation (EM).

    Candidates are selected because they agree, so fitting on them alone would overestimate
    agreement between strangers. To correct this selection bias, all remaining pairs are
    distributed over the non-candidate patterns.
    """
    patterns = list(product(*_INITIAL_LEVEL_PROBS.values()))
    counts = np.array(
        [pattern_counts.get(pattern, 0) for pattern in patterns], dtype=float
    )
    is_unobserved = np.array(
        [not _is_candidate_pattern(*pattern[:3]) for pattern in patterns]
    )
    initial_probs = {
        field: np.array(list(levels.values()))
        for field, levels in _INITIAL_LEVEL_PROBS.items()
    }
    # Any two contacts may share a common email by chance, regardless of their latent class.
    odds = common_email_share / max(1 - common_email_share, 1e-9)
    initial_probs["email"][list(_INITIAL_LEVEL_PROBS["email"]).index("common")] += odds
    initial_probs["email"] /= initial_probs["email"].sum(axis=0)
    has_level = {
        field: np.array(
            [
                [pattern[field_index] == level for level in levels]
                for pattern in patterns
            ]
        )
        for field_index, (field, levels) in enumerate(_INITIAL_LEVEL_PROBS.items())
    }
    # Expect about as many related pairs as contacts, even if placeholder values inflate the counts.
    related_pairs = min(counts.sum() / 2, math.sqrt(2 * total_pairs))
    class_priors = np.array([related_pairs, related_pairs, total_pairs]) + 1
    level_probs = dict(initial_probs)
    for _ in range(_EM_ITERATIONS):
        joint = class_priors * np.prod(
            [has_level[field] @ level_probs[field] for field in level_probs], axis=0
        )
        marginal = joint.sum(axis=1)
        imputed_counts = (
            counts
            + (total_pairs - counts.sum())
            * is_unobserved
            * marginal
            / marginal[is_unobserved].sum()
        )
        expected_counts = joint * (imputed_counts / marginal)[:, None]
        class_priors = (expected_counts.sum(axis=0) + 1) / (total_pairs + 3)
        for field, prior in initial_probs.items():
            smoothed_counts = (
                has_level[field].T @ expected_counts + _PRIOR_WEIGHT * prior
            )
            level_probs[field] = smoothed_counts / smoothed_counts.sum(axis=0)
        # Hold fixed the parameters that define these classes, or they would absorb duplicates too.
        for field, match_class in (("name", _HOUSEHOLD), ("email", _STRANGERS)):
            level_probs[field][:, match_class] = initial_probs[field][:, match_class]
    return class_priors, level_probs


def _add_implicit_pair_counts(
    explicit_counts: Mapping[tuple[str, ...], int],
    pair_counts_by_kind: Mapping[str, float],
    total_pairs: int,
) -> Counter:
    """Add counts for unenumerated pairs in large blocks, assuming each agrees on one attribute."""
    pattern_counts = Counter(explicit_counts)
    for field_index, (kind, pattern) in enumerate(_SINGLE_ATTRIBUTE_PATTERNS.items()):
        already_counted = sum(
            count
            for other, count in explicit_counts.items()
            if other[field_index] == pattern[field_index]
        )
        pattern_counts[pattern] += min(
            max(pair_counts_by_kind.get(kind, 0) - already_counted, 0),
            total_pairs - pattern_counts.total(),
        )
    return pattern_counts


def _is_candidate_pattern(name: str, email: str, address: str) -> bool:
    is_fuzzy_match = name == "close" and address == "same_area"
    return name == "same" or email != "none" or address == "same_home" or is_fuzzy_match


def _posterior(class_priors: np.ndarray, level_probs: dict[str, np.ndarray]) -> Column:
    def joint_prob(match_class: int) -> Column:
        prob = lit(float(class_priors[match_class]))
        for field, levels in _INITIAL_LEVEL_PROBS.items():
            fitted_probs = level_probs[field][:, match_class].tolist()
            prob_by_level = map_from_arrays(lit(list(levels)), lit(fitted_probs))
            prob = prob * prob_by_level[col(field)]
        return prob

    return joint_prob(_SAME_PERSON) / (
        joint_prob(_SAME_PERSON) + joint_prob(_HOUSEHOLD) + joint_prob(_STRANGERS)
    )


def _find_shared_attributes(tables: Tables, names: DataFrame) -> DataFrame:
    """Return contacts' shared attributes: type (``kind``), ID (``item``), count (``holders``)."""

    def select_attribute(df: DataFrame, kind: str, value: Column) -> DataFrame:
        return df.select("contact_id", lit(kind).alias("kind"), value.alias("value"))

    emails = tables.join_by_owner(tables["email"], names, "email")
    addresses = tables.join_by_owner(tables["address"], names, "address")
    area = postal_area("postal_code")
    attributes = (
        select_attribute(names, "name", col("name"))
        .union(select_attribute(emails, "email", match_key("email")))
        .union(select_attribute(addresses, "area", area))
        .union(
            select_attribute(
                addresses, "home", concat(area, lit("-"), match_key("street_address"))
            )
        )
    )
    with_counts = with_group_totals(
        materialize(attributes.dropna().distinct()),
        _ATTRIBUTE_KEYS,
        F.min("contact_id").alias("first_id"),
        F.count("*").alias("holders"),
    )
    # Hash the attribute with its lowest contact ID to get a compact 8-byte surrogate key.
    item = xxhash64("first_id", *_ATTRIBUTE_KEYS).alias("item")
    return with_counts.where(col("holders") > 1).select(
        "contact_id", "kind", item, "holders"
    )


def _generate_candidate_pairs(attributes: DataFrame, names: DataFrame) -> DataFrame:
    is_area = col("kind") == "area"
    names_by_area = salted_join(attributes.where(is_area), names.dropna(), "contact_id")
    fuzzy_pairs = find_pairs_within_two_edits(
        names_by_area.select("contact_id", "item", "name")
    ).drop("edits")
    return _generate_block_pairs(
        attributes.where(~is_area).select("item", "contact_id")
    ).union(fuzzy_pairs)


def _generate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Self-join materialized (block, contact) rows into pairs. Block sizes must be bounded."""
    pairs = blocks.toDF("block", "contact_id").join(
        blocks.toDF("block", "other_id"), "block"
    )
    return pairs.where(col("contact_id") < col("other_id")).select(_PAIR_KEYS)


def _split_large_blocks(
    tables: Tables,
    large_blocks: DataFrame,
    attributes: DataFrame,
    names: DataFrame,
    max_block_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return large-block memberships and the pairs in them that agree on more than any block key.

    Each large block is split by its members' attributes in other fields. A sub-block that still
    exceeds ``max_block_size`` is also recorded as a large block and is split again.
    """
    kind, size = col("kind"), col("class_size")
    members = large_blocks.select("contact_id", "item", array(kind), "holders")
    block_dfs = [members.toDF("contact_id", "class_id", "kinds", "class_size")]
    pair_dfs = [
        _find_similar_name_pairs(
            salted_join(block_dfs[0], names.dropna(), "contact_id")
        )
    ]
    contact_items = _get_contact_items(
        tables, large_blocks.select("contact_id").distinct(), attributes
    )
    address_kinds = ["home", "area"]
    same_field_kinds = when(kind.isin(address_kinds), lit(address_kinds)).otherwise(
        array(kind)
    )
    while True:
        sub_blocks = (
            salted_join(contact_items, block_dfs[-1], "contact_id")
            .where(~arrays_overlap("kinds", same_field_kinds))
            .select(
                "contact_id",
                col("class_id").bitwiseXOR(col("item")).alias("class_id"),
                sort_array(array_append("kinds", kind)).alias("kinds"),
            )
        )
        size_agg = F.count("*").alias("class_size")
        with_sizes = with_group_totals(
            materialize(sub_blocks.distinct()), "class_id", size_agg
        )
        with_sizes, metrics = materialize_with_metrics(
            with_sizes.where(size > 1), large=count_if(size > max_block_size)
        )
        pair_dfs.append(
            _generate_block_pairs(
                with_sizes.where(size <= max_block_size).select(
                    "class_id", "contact_id"
                )
            )
        )
        if not metrics["large"]:
            return reduce(DataFrame.unionByName, block_dfs), reduce(
                DataFrame.union, pair_dfs
            )
        block_dfs.append(with_sizes.where(size > max_block_size))


def _find_similar_name_pairs(members: DataFrame) -> DataFrame:
    """Fuzzy-match the distinct names in each block, then expand the matches to contact pairs."""
    with_spellings = materialize(
        members.withColumn("spelling", xxhash64("class_id", "name"))
    )
    similar_names = find_pairs_within_two_edits(
        with_spellings.select("spelling", "class_id", "name").distinct()
    )
    pairs = similar_names.toDF("one", "other", "edits")
    contacts = with_spellings.select("spelling", "contact_id")
    for side in ("one", "other"):
        pairs = salted_join(contacts.toDF(side, f"{side}_id"), pairs, side)
    id_cols = ["one_id", "other_id"]
    return pairs.select(least(*id_cols), greatest(*id_cols)).toDF(*_PAIR_KEYS)


def _get_contact_items(
    tables: Tables, contacts: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Union shared attributes with the activities of ``contacts``, as ``kind`` and ``item``."""
    activity_items = tables.join_by_contact(
        tables.links(), contacts, "left_semi"
    ).select(
        "contact_id",
        lit("activity").alias("kind"),
        xxhash64("activity_id").alias("item"),
    )
    return materialize(activity_items.distinct().union(attributes.drop("holders")))


def _agreement_levels() -> dict[str, Column]:
    """Derive the agreement level of every field except name from the shared ``kinds``."""

    def is_shared(kind: str) -> Column:
        return array_contains("kinds", kind)

    levels = {
        "email": when(is_shared("email"), "same").when(is_shared("common"), "common"),
        "address": when(is_shared("home"), "same_home").when(
            is_shared("area"), "same_area"
        ),
        "activities": when(is_shared("activity"), "shared"),
    }
    return {field: level.otherwise("none") for field, level in levels.items()}


def _compare_pairs(
    tables: Tables, pairs: DataFrame, names: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Compute each pair's agreement level for every field in the model."""
    contact_ids = pairs.select(
        explode(array(*_PAIR_KEYS)).alias("contact_id")
    ).distinct()
    shared_kinds = _find_shared_kinds(
        pairs, _get_contact_items(tables, contact_ids, attributes)
    )

    with_names = salted_join(pairs, names, "contact_id")
    other_names = names.toDF("other_id", "other")
    with_names = salted_join(
        with_names, other_names, "other_id", hot=find_hot_keys(pairs, "other_id")
    )
    edit_distance = levenshtein("name", "other", 2)
    return with_names.join(shared_kinds, _PAIR_KEYS, "left").select(
        *_PAIR_KEYS,
        when(edit_distance == 0, "same")
        .when(edit_distance > 0, "close")
        .when(edit_distance < 0, "different")
        .otherwise("unknown")
        .alias("name"),
        *[level.alias(field) for field, level in _agreement_levels().items()],
    )


def _find_shared_kinds(pairs: DataFrame, contact_items: DataFrame) -> DataFrame:
    """Collect the item ``kinds`` each pair shares, probing from the contact with fewer items."""
    item_counts = contact_items.groupBy("contact_id").count().toDF("one", "size")
    exploded_pairs = pairs.withColumn("one", explode(array(*_PAIR_KEYS)))
    sort_key = struct("size", "one")
    ordered_pairs = materialize(
        salted_join(exploded_pairs, item_counts, "one")
        .groupBy(_PAIR_KEYS)
        .agg(
            F.min(sort_key)["one"].alias("lesser"),
            F.max(sort_key)["one"].alias("greater"),
        )
    )
    lesser_items = contact_items.withColumnRenamed("contact_id", "lesser")
    probes = grid_join(
        ordered_pairs,
        lesser_items,
        "lesser",
        hot_left=find_hot_keys(ordered_pairs, "lesser"),
        hot_right=find_hot_keys(lesser_items, "lesser"),
    )
    greater_items = contact_items.withColumnRenamed("contact_id", "greater")
    shared_items = salted_join(
        probes, greater_items, greater_items.columns, "left_semi"
    )
    return shared_items.groupBy(_PAIR_KEYS).agg(collect_set("kind").alias("kinds"))
