"""Tests for importance resampling against SQL and pure Python reference implementations."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from rollbook.llm import equivalent_sql as sql
from rollbook.llm import jobs
from rollbook.llm.importance import (
    NgramFeatures,
    sample_documents,
    fit_importance,
    resample,
)
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams_to_buckets(text, features):
    words = tokenize_words(text)
    return [
        zlib.crc32(b" ".join(words[i : i + length])) % features.buckets
        for length in range(1, features.longest + 1)
        for i in range(len(words) - length + 1)
    ]


def brute_force_scores(rows, target_texts, features, percent, min_words):
    corpus, target = (
        Counter(
            bucket
            for text in texts
            for bucket in hash_ngrams_to_buckets(text, features)
        )
        for texts in ([text for _, text in rows], target_texts)
    )
    corpus_total = corpus.total() + features.buckets
    target_total = target.total() + features.buckets
    scored = []
    for doc_id, text in rows:
        log_ratios = [
            math.floor(
                1000
                * math.log(
                    (target[b] + 1) * corpus_total / ((corpus[b] + 1) * target_total)
                )
            )
            for b in hash_ngrams_to_buckets(text, features)
        ]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        uniform = (
            int(hashlib.sha256(f"0:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        gumbel_noise = math.floor(-1000 * math.log(-math.log(uniform)))
        score = None if doc_id is None else weight + gumbel_noise
        scored.append(
            [doc_id, len(tokenize_words(text)), len(log_ratios), weight, score, None]
        )
    eligible = [row for row in scored if row[0] is not None and row[1] >= min_words]
    eligible.sort(key=lambda row: (-row[4], row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[5] = rank
    return Counter(map(tuple, scored))


def make_target_df(spark, texts):
    return table(spark, [(text,) for text in texts], "text string")


def test_job_matches_sql(spark, small):
    assert_matches_sql(
        jobs.importance_sample(spark, small), small, sql.IMPORTANCE_SAMPLE
    )


@pytest.mark.parametrize(
    "features, percent, min_words",
    [
        (NgramFeatures(1, 10_000), 10, 20),
        (NgramFeatures(2, 97), 37, 2),
        (NgramFeatures(4, 5000), 100, 0),
    ],
)
def test_edge_case_rows_and_tied_scores_match_brute_force(
    spark, as_if_large, features, percent, min_words
):
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 25)
    rows = [
        *make_edge_case_rows(),
        *[(n, generate_text(rng, rng.randint(0, 40))) for n in range(100, 400)],
    ]
    rows += [(n, duplicate_text) for n in range(1000, 1600)] + [
        (-1, duplicate_text)
    ] * 9
    target_texts = [
        None,
        "",
        duplicate_text,
        "A_b-C9 É`é",
        *(generate_text(rng, 30) for _ in range(20)),
    ]
    docs = documents(spark, rows)

    model = fit_importance(docs, make_target_df(spark, target_texts), features)
    actual = resample(docs, model, percent, min_words).collect()

    assert Counter(map(tuple, actual)) == brute_force_scores(
        rows, target_texts, features, percent, min_words
    )


def test_sampled_documents_match_target_topic(spark):
    rng = random.Random(0)

    def generate_topic_text(*topic_words):
        return " ".join(rng.choices(topic_words, k=30))

    rows = [
        (
            n,
            (
                generate_topic_text("oven", "salt")
                if n % 5
                else generate_topic_text("star", "orbit")
            ),
        )
        for n in range(500)
    ]
    docs = documents(spark, rows)
    model = fit_importance(
        docs, make_target_df(spark, [generate_topic_text("star", "orbit")] * 200)
    )

    sample_df, same_seed_df, other_seed_df = (
        sample_documents(docs, model, seed=seed) for seed in (1, 1, 2)
    )

    assert sample_df.columns == docs.columns
    assert [row.doc_id % 5 for row in sample_df.collect()] == [0] * 50
    assert (
        sorted(sample_df.collect())
        == sorted(same_seed_df.collect())
        != sorted(other_seed_df.collect())
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "word " * 30)]])
def test_empty_inputs_select_no_documents(spark, rows):
    docs = documents(spark, rows)
    actual = resample(docs, fit_importance(docs, make_target_df(spark, []))).collect()
    assert Counter(map(tuple, actual)) == brute_force_scores(
        rows, [], NgramFeatures(), 10, 20
    )
