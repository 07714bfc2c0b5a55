"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from rollbook.llm import equivalent_sql as sql
from rollbook.llm import jaccard, jobs, shingles
from rollbook.llm.jaccard import (
    JaccardSettings,
    count_links,
    near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)


def extract_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1) if words else []
    return frozenset(tuple(words[i : i + width]) for i in starts)


def brute_force_clusters(rows, settings):
    """Return shingle sets by id, all similar pairs, and the minimum id in each id's component."""
    texts = dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    shingle_sets = {
        doc_id: extract_shingles(text, settings.words) for doc_id, text in texts.items()
    }
    edges, components = {}, {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(filter(shingle_sets.get, shingle_sets), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        score = Fraction(
            overlap, len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )
        if score >= Fraction(str(settings.threshold)):
            edges[left, right] = float(score)
            low, high = sorted((components[left], components[right]))
            components = {
                doc_id: low if component == high else component
                for doc_id, component in components.items()
            }
    return shingle_sets, edges, components


def generate_near_duplicates(seed):
    """Generate clusters of texts by replacing, inserting or deleting a few words in earlier ones."""
    rng, texts = random.Random(seed), []
    boilerplate = generate_text(rng, 12).split()
    for _ in range(12):
        variants = [
            boilerplate * rng.randrange(2)
            + generate_text(rng, rng.randint(3, 90)).split()
        ]
        for _ in range(20):
            words = list(rng.choice(variants[-4:]))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = generate_text(
                rng, rng.randrange(4)
            ).split()
            variants.append(words)
        texts += [rng.choice([" ", "\n\t"]).join(words) for words in variants]
    texts += [text.upper() for text in texts[::30]]
    # Sharing 17 of 20 four-word shingles exactly meets the 0.85 threshold; 16 of 20 falls below it.
    for prefix, sizes in (("on", (23, 20)), ("below", (23, 19))):
        texts += [" ".join(f"{prefix}{n}" for n in range(size)) for size in sizes]
    return [
        *make_edge_case_rows(),
        *zip(rng.sample(range(100, 999), len(texts)), texts),
    ]


def test_job_matches_sql(spark, medium):
    assert_matches_sql(jobs.near_duplicates(spark, medium), medium, sql.NEAR_DUPLICATES)


@pytest.mark.parametrize(
    "similarity", [JaccardSettings(4, 0.85), JaccardSettings(1, 0.6)], ids=str
)
def test_groups_match_brute_force_connected_components(
    spark, as_if_large, monkeypatch, similarity
):
    monkeypatch.setattr(shingles, "_SHINGLES_PER_BUCKET", 100)
    monkeypatch.setattr(shingles, "_DOCUMENTS_PER_BUCKET", 20)
    rows = generate_near_duplicates(similarity.words)
    shingle_sets, _, components = brute_force_clusters(rows, similarity)
    actual = near_duplicate_groups(documents(spark, rows), similarity).collect()
    assert sorted(actual) == [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    ]


@pytest.mark.parametrize(
    "similarity", [JaccardSettings(), JaccardSettings(2, 0.5)], ids=str
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, similarity):
    rows = generate_near_duplicates(similarity.words)
    shingle_sets, edges, _ = brute_force_clusters(rows, similarity)
    canonical_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(shingle_sets.items())
        if shingle_set
    }

    members, pairs = result = find_similar_pairs(documents(spark, rows), similarity)

    assert sorted(members.collect()) == [
        (n, len(shingle_set), canonical_ids.get(shingle_set, n))
        for n, shingle_set in shingle_sets.items()
    ]
    expected_pairs = [
        (*pair, score)
        for pair, score in edges.items()
        if set(pair) <= set(canonical_ids.values())
    ]
    assert sorted(pairs.collect()) == expected_pairs
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    actual_degrees = count_links(result).select("doc_id", "n_links").collect()
    assert sorted(actual_degrees) == [
        (doc_id, degrees[doc_id]) for doc_id in shingle_sets
    ]


def test_large_near_duplicate_group_verifies_linear_number_of_pairs(spark, monkeypatch):
    words = generate_text(random.Random(0), 200).split()
    verified_pairs = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        verified_pairs.extend(pairs.collect())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    rows = [
        (n, " ".join([*words[: n % 200], f"v{n}", *words[n % 200 :]]))
        for n in range(600)
    ]
    result = near_duplicate_groups(documents(spark, rows))
    assert result.select("component_id").distinct().collect() == [(0,)]
    assert len(verified_pairs) == len(set(verified_pairs)) < 3 * len(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_documents_are_not_grouped(spark, rows):
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted(actual) == [(doc_id, 0, doc_id) for doc_id, _ in rows]


def test_set_summaries_returns_sizes_digests_and_singleton_shingle_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "_SHINGLES_PER_BUCKET", 2000)
    monkeypatch.setattr(shingles, "_DOCUMENTS_PER_BUCKET", 20)
    rows = list(enumerate((text or "" for _, text in generate_near_duplicates(0)), -9))
    shingle_sets = {doc_id: extract_shingles(text, 3) for doc_id, text in rows}
    doc_freq = Counter(
        shingle for shingle_set in shingle_sets.values() for shingle in shingle_set
    )

    actual = shingles.set_summaries(documents(spark, rows), 3).collect()

    assert sorted((row.doc_id, row.size, row.private) for row in actual) == [
        (
            doc_id,
            len(shingle_set),
            sum(doc_freq[shingle] == 1 for shingle in shingle_set),
        )
        for doc_id, shingle_set in shingle_sets.items()
    ]
    digest_set_pairs = {(bytes(row.digest), shingle_sets[row.doc_id]) for row in actual}
    assert (
        len(digest_set_pairs)
        == len(dict(digest_set_pairs))
        == len(set(shingle_sets.values()))
    )
