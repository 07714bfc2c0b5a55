"""Tests for SimHash fingerprints and the anchor-point join against a pure Python reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col

from rollbook.llm import jobs
from rollbook.llm.anchors import HammingCode, find_near_matches, find_near_pairs
from rollbook.llm.simhash import (
    SimHash,
    drop_simhash_duplicates,
    update_simhash_groups,
    simhash_groups,
)
from tests.compare import get_query_plan
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, table

UINT64_MASK = 2**64 - 1


def fingerprint(text, width=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(rows, width=3, max_distance=2):
    fingerprints = [(doc_id, fingerprint(text, width)) for doc_id, text in rows]
    components = {bits: {bits} for _, bits in fingerprints}
    for left, right in combinations(list(components), 2):
        if (left ^ right).bit_count() <= max_distance:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    rows_with_id = [
        (doc_id, bits) for doc_id, bits in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            bits,
            min(
                (n for n, other_bits in rows_with_id if other_bits in components[bits]),
                default=None,
            ),
        )
        for doc_id, bits in fingerprints
    ]


def signed(bits):
    return bits - (bits >> 63 << 64)


def flip_random_bits(rng, bits, count, positions=range(64)):
    return bits ^ sum(1 << pos for pos in rng.sample(positions, count))


def test_job_matches_brute_force(spark, small):
    columns = pq.read_table(f"{small}/documents.parquet").to_pydict()
    expected = groups(zip(columns["doc_id"], columns["text"]))
    assert any(doc_id != component for doc_id, _, component in expected)
    assert sorted(jobs.simhash_duplicates(spark, small).collect()) == sorted(
        (doc_id, f"{bits:016x}", component) for doc_id, bits, component in expected
    )


def test_anchors_within_radius_match_brute_force_for_small_hamming_code(spark):
    code, word_col = HammingCode(3), col("id")
    words_df = spark.range(128).withColumn("syndrome", code.syndrome(word_col))
    nearest_anchors = dict(words_df.select(word_col, code.home(word_col)).collect())
    probes_df = words_df.join(code.steps(spark, 3), "syndrome")
    assert len(set(nearest_anchors.values())) == 16
    assert all(
        (word ^ anchor).bit_count() <= 1 for word, anchor in nearest_anchors.items()
    )
    assert sorted(
        probes_df.select(word_col, word_col.bitwiseXOR(col("flips"))).collect()
    ) == [
        (word, anchor)
        for word in range(128)
        for anchor in sorted(set(nearest_anchors.values()))
        if (word ^ anchor).bit_count() <= 3
    ]


@pytest.mark.parametrize(
    "max_distance, crowd", [(0, 9), (1, 9), (2, 1024), (2, 9), (2, 0), (3, 9)]
)
def test_finds_each_near_pair_exactly_once(spark, as_if_large, max_distance, crowd):
    rng = random.Random(max_distance)
    centres = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(20))]
    values = {
        flip_random_bits(rng, centre, rng.randint(0, 3))
        for centre in centres
        for _ in range(25)
    }
    values |= {
        flip_random_bits(rng, centres[2], rng.randint(1, 4), range(24, 64))
        for _ in range(500)
    }
    rows = [(signed(bits),) for bits in values] + [(None,)]

    result = find_near_pairs(
        table(spark, rows, "fingerprint long"), max_distance, crowd
    )

    assert "Cartesian" not in get_query_plan(
        result
    ) and "NestedLoop" not in get_query_plan(result)
    assert sorted(result.collect()) == [
        (left, right, distance)
        for left, right in combinations(sorted(map(signed, values)), 2)
        if (distance := ((left ^ right) & UINT64_MASK).bit_count()) <= max_distance
    ]


def test_edge_case_rows_edit_chains_and_duplicate_skew_match_brute_force(
    spark, as_if_large
):
    rng = random.Random(0)
    words = generate_text(rng, 600).split()
    revisions = []
    for _ in range(60):
        words[rng.randrange(600)] = generate_text(rng, 1)
        revisions.append(" ".join(words))
    texts = [
        *revisions,
        *[revisions[30].upper()] * 40,
        "a b " * 40_000,
        "tied votes of two",
    ]
    rows = [
        *make_edge_case_rows(),
        *zip(rng.sample(range(100, 999), len(texts)), texts),
    ]

    actual = simhash_groups(documents(spark, rows), SimHash(3, 2)).collect()

    expected = [
        (doc_id, signed(bits), component) for doc_id, bits, component in groups(rows)
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert (
        len({row.fingerprint for row in actual})
        > len({row.component_id for row in actual}) + 9
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(random.Random(0), 900)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, "other"),
        (None, "nameless"),
    ]
    docs = documents(spark, rows).select(
        "text", "doc_id", "component_id", "fingerprint"
    )
    deduped_df = drop_simhash_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row[1:] for row in deduped_df.collect()) == [
        (n, "extra", "extra") for n in (3, 9)
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("crowd", [1024, 9])
def test_finds_each_probe_match_exactly_once(spark, as_if_large, crowd):
    rng = random.Random(crowd)
    centres = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(20))]

    def generate_fingerprints():
        values = {
            flip_random_bits(rng, centre, rng.randint(0, 2)) for centre in centres * 12
        }
        values |= {
            flip_random_bits(rng, centres[2], rng.randint(1, 3), range(24, 64))
            for _ in range(200)
        }
        return sorted(map(signed, values))

    probes = generate_fingerprints()
    stored = generate_fingerprints()
    join_inputs = [
        table(spark, zip([*values, None]), "fingerprint long")
        for values in (probes, stored)
    ]

    assert sorted(find_near_matches(*join_inputs, 2, crowd).collect()) == [
        (probe, candidate, distance)
        for probe in probes
        for candidate in stored
        if (distance := ((probe ^ candidate) & UINT64_MASK).bit_count()) <= 2
    ]


def test_incremental_run_extends_and_merges_existing_groups(spark, tmp_path):
    rng = random.Random(1)
    words = generate_text(rng, 900).split()
    revisions = []
    for _ in range(60):
        words[rng.randrange(900)] = generate_text(rng, 1)
        revisions.append(" ".join(words))
    rows = list(zip(rng.sample(range(100, 999), len(revisions)), revisions))
    old_rows = [*make_edge_case_rows(), *rows[::10], *rows[1::10]]
    new_rows = [
        *(row for row in rows if row not in old_rows),
        rows[0],
        (50, "nameless"),
        (None, None),
    ]
    existing_groups = [
        (doc_id, f"{bits:016x}", component)
        for doc_id, bits, component in groups(old_rows)
    ]
    existing_df = table(
        spark, existing_groups, "doc_id long, fingerprint string, component_id long"
    )
    existing_df.write.parquet(f"{tmp_path}/earlier")
    documents(spark, new_rows).write.parquet(f"{tmp_path}/documents.parquet")

    actual = jobs.simhash_duplicates(
        spark, str(tmp_path), earlier=f"{tmp_path}/earlier"
    ).collect()

    expected = [
        (doc_id, f"{bits:016x}", component)
        for doc_id, bits, component in groups(old_rows + new_rows)
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert len({row[2] for row in expected[: len(old_rows)]}) < len(
        {row[2] for row in existing_groups}
    )


def test_incremental_update_with_empty_inputs_returns_no_groups(spark):
    existing_df = table(spark, [], "doc_id long, fingerprint long, component_id long")
    assert update_simhash_groups(existing_df, documents(spark, [])).collect() == []
