"""Tests for closed syncmers against a reference implementation of their definition."""

from __future__ import annotations

import random
from base64 import b64encode

import pytest
import xxhash
from pyspark.sql.functions import lit

from rollbook.llm.syncmers import (
    CHARACTERS,
    Syncmers,
    align_documents,
    compute_fingerprints,
    jaccard_similarity,
)
from tests.llm.corpus import (
    assert_jvm_only_plan,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)


def spark_hash(*values):
    """Replicate Spark's ``xxhash64``, using each value's hash as the seed for the next."""
    seed = 42
    for value in values:
        data = (
            value.encode()
            if isinstance(value, str)
            else value.to_bytes(8, "little", signed=True)
        )
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed - (seed >> 63 << 64)


def closed_syncmers(tokens, k, s):
    padding = k - 1 - s // 2
    hashes = [0] * padding + [spark_hash(token) for token in tokens] + [0] * padding
    for i in range(len(hashes) - k + 1) if tokens else []:
        kmer = hashes[i : i + k]
        smer_hashes = [
            spark_hash(*kmer[start : start + s]) for start in range(k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            yield i - padding, spark_hash(*kmer)


@pytest.mark.parametrize(
    "syncmers", [Syncmers(), Syncmers(2, 1), Syncmers(15, 5, CHARACTERS)]
)
def test_anchors_match_closed_syncmers_and_cover_all_tokens(spark, syncmers):
    rng = random.Random(0)
    texts = [
        "",
        "a a a a a a a a a a a",
        *(generate_text(rng, size).title() for size in (1, 2, 9, 700)),
    ]
    result = documents(spark, enumerate(texts)).select("text", syncmers.anchors("text"))
    for text, anchors in result.collect():
        words = text.lower().split()
        tokens = list("".join(words)) if syncmers.token == CHARACTERS else words
        assert anchors == list(closed_syncmers(tokens, syncmers.k, syncmers.s))
        covered = {
            start + offset for start, _ in anchors for offset in range(syncmers.k)
        }
        assert covered >= set(range(len(tokens)))


def test_edge_case_fingerprints_depend_only_on_words(spark):
    rows = make_edge_case_rows()
    result = compute_fingerprints(documents(spark, rows, files=1))
    assert_jvm_only_plan(result)
    ids, fingerprints = zip(*result.collect())
    words = [tuple((text or "").split()) for _, text in rows]
    assert list(ids) == [doc_id for doc_id, _ in rows] and fingerprints[0] == ""
    assert (
        len(set(fingerprints)) == len(set(words)) == len(set(zip(fingerprints, words)))
    )
    assert compute_fingerprints(documents(spark, [])).count() == 0


def test_jaccard_similarity_approximates_text_overlap(spark):
    rng = random.Random(0)
    text_a, text_b, text_c = (generate_text(rng, 2000) for _ in range(3))
    cjk_text = "".join(chr(0x4E00 + rng.randrange(999)) for _ in range(3000))
    rows = [
        (text_a, text_a.upper(), 1),
        (f"{text_a} {text_b}", f"{text_c} {text_a}", 1 / 3),
        (cjk_text[:2000], cjk_text[1000:], 1 / 3),
        (text_a, text_b, 0),
        (None, "", 1),
        (None, text_a, 0),
    ]
    pairs_df = table(
        spark,
        [(a, b, float(overlap)) for a, b, overlap in rows],
        "a string, b string, s double",
    )
    scores = pairs_df.select(
        "s", jaccard_similarity(*map(Syncmers().fingerprint, "ab"))
    ).collect()
    assert [actual for _, actual in scores] == pytest.approx(
        [expected for expected, _ in scores], abs=0.03
    )


def test_similarity_of_long_text_without_whitespace_is_robust_to_edits(spark):
    # Synthetic test data generated from random bytes.
    blob = b64encode(random.Random(0).randbytes(4500)).decode()
    rows = [(blob, f"x{blob}"), (blob[:4000], blob[2001:]), (blob[:3000], blob[3000:])]
    indexed_rows = [(i, *pair) for i, pair in enumerate(rows)]
    pairs_df = table(spark, indexed_rows, "pair_no int, a string, b string").orderBy(
        "pair_no"
    )
    actual = pairs_df.select(
        jaccard_similarity(*map(Syncmers().fingerprint, "ab"))
    ).collect()
    assert [row[0] for row in actual] == pytest.approx([1, 1 / 3, 0], abs=0.03)


def test_alignment_locates_shifted_passage(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 100)
    texts = [
        f"{generate_text(rng, prefix_len)} {passage} {generate_text(rng, 50)}"
        for prefix_len in (20, 320)
    ]
    docs = documents(spark, [*enumerate(texts), (2, None), (3, generate_text(rng, 99))])
    candidate_pairs = [(0, 1), (0, 1), (0, 2), (0, 3), (0, 9), (None, 1)]
    pairs_df = table(spark, candidate_pairs, "doc_id int, other_id int").withColumn(
        "text", lit("extra")
    )

    [alignment] = align_documents(docs, pairs_df).collect()

    assert (alignment.doc_id, alignment.other_id, alignment.shift) == (0, 1, 300)
    assert 20 <= alignment.first < 26 and 106 < alignment.last <= 112
