"""Tests for the quality and toxicity classifiers. Low-quality and toxic texts are synthetic."""

from __future__ import annotations

import math
import random
import string
import zlib
from collections import Counter
from functools import reduce
from itertools import pairwise

import numpy as np
import pytest
import regex

from rollbook.errors import RollbookError
from rollbook.llm import jobs
from rollbook.llm.characters import ngram_hashes, iter_char_chunks
from rollbook.llm.corpus import read_table
from rollbook.llm.quality import fit_quality
from rollbook.llm.supervision import examples
from rollbook.llm.toxicity import ToxicitySettings, fit_toxicity, learn
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    splitmix64_mix,
    table,
)

INSULTS = ["dolt", "numpty", "wazzock"]


def labelled(spark, texts, files=3):
    labels = table(
        spark, [(n, n % 2) for n in range(len(texts))], "doc_id long, label int"
    )
    return documents(spark, enumerate(texts), files), labels


def predict_scores(spark, model, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.score(spark))
        .collect()
    )
    return [score for _, score in sorted(rows)]


def generate_low_quality_text(dice):
    words = generate_text(dice, 60).split()
    return dice.choice(
        [" ".join(words[:1] * 60), "$$$ ".join(words), "!! ".join(words).upper()]
    )


def collect_holdout_predictions(spark, corpus_dir, job, label_col):
    scored_df = job(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    return np.array(
        scored_df.where("held_out").select(label_col, "predicted", "score").collect()
    ).T


def test_predicts_quality_on_holdout_set(spark, medium):
    y_true, y_pred, _ = collect_holdout_predictions(
        spark, medium, jobs.quality_scores, "quality"
    )
    assert y_pred[y_true == 1].mean() > 0.97 and y_pred[y_true == 0].mean() < 0.2


def test_predicts_toxicity_on_holdout_set(spark, large):
    y_true, y_pred, _ = collect_holdout_predictions(
        spark, large, jobs.toxicity_scores, "toxic"
    )
    assert y_pred[y_true == 1].mean() > 0.8 and y_pred[y_true == 0].mean() < 0.01


def test_quality_averages_over_full_text_and_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, 60) if n % 2 else generate_low_quality_text(rng)
        for n in range(120)
    ]
    model, repartitioned_model = (
        fit_quality(*labelled(spark, texts, files)) for files in (1, 5)
    )
    good = generate_text(rng, 200)
    poor = "$$$ ".join(generate_text(rng, 200).split())

    scores = predict_scores(
        spark, model, [good, poor + good * 100, poor, good + poor * 100, "zulu " * 50]
    )

    assert min(scores[:2]) > 0.9 and max(scores[2:]) < 0.1
    assert np.array_equal(model.vectors, repartitioned_model.vectors)


def test_detects_insult_in_long_text_regardless_of_position_or_case(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(20, 400)) for _ in range(300)]
    texts[1::2] = [f"{text} {rng.choice(INSULTS)}" for text in texts[1::2]]
    model = fit_toxicity(*labelled(spark, texts))
    long_text = generate_text(rng, 40_000)

    scores = predict_scores(
        spark,
        model,
        [
            long_text,
            "",
            f"{long_text} wazzock",
            f"{long_text[:65_516]} NUMPTY!! {long_text}",
        ],
    )

    assert max(scores[:2]) < 0.5 < min(scores[2:])


def ngram_hash(ngram):
    return reduce(
        lambda acc, char: (acc + ord(char) + 1) * 0x9E3779B97F4A7C15 % 2**64, ngram, 0
    )


def extract_char_ngrams(text, lengths):
    return [text[i : i + n] for n in lengths for i in range(len(text) - n + 1)]


def test_quality_scores_match_softmax_of_mean_vector(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, 60) if n % 2 else generate_low_quality_text(rng)
        for n in range(40)
    ]
    model, texts = fit_quality(*labelled(spark, texts)), [*texts[:4], *EDGE_CASE_TEXTS]

    def compute_expected_score(text):
        word_hashes = [
            splitmix64_mix(
                sum(splitmix64_mix(i << 32 | ord(char)) for i, char in enumerate(word))
            )
            for word in regex.findall(r"[^\x00-\x20]+", text)
        ]
        hashes = [
            *word_hashes,
            *((second - first) % 2**64 for first, second in pairwise(word_hashes)),
        ]
        hashes += map(
            ngram_hash, extract_char_ngrams(f" {text} ", model.settings.ngram_lengths)
        )
        buckets = [1, *(h >> 64 - model.settings.bucket_bits for h in hashes)]
        poor_logit, good_logit = (
            model.vectors[buckets].mean(axis=0, dtype=float) @ model.output + model.bias
        )
        return 1 / (1 + math.exp(poor_logit - good_logit))

    expected = [compute_expected_score(text or "") for text in texts]
    assert predict_scores(spark, model, texts) == pytest.approx(expected, rel=1e-3)


def test_toxicity_ratios_and_scores_match_brute_force(spark):
    def extract_features(text):
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        ngrams = [
            g
            for word in words
            for g in extract_char_ngrams(f" {word} ", model.vocabulary.lengths)
        ]
        return Counter(
            {ngram_hash(g): math.log2(1 + n) for g, n in Counter(ngrams).items()}
        )

    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 9)}, {' DOLT!' * (n % 4) if n % 2 else 'kind'}"
        for n in range(61)
    ]
    model = fit_toxicity(*labelled(spark, texts))

    clean, toxic = (
        sum(map(extract_features, texts[label::2]), Counter()) for label in (0, 1)
    )
    hashes = model.vocabulary.hashes.tolist()
    ratios = [
        math.log((toxic[h] / 30 + 1 / 31) / (clean[h] / 31 + 1 / 31)) for h in hashes
    ]
    assert model.ratios == pytest.approx(ratios) and min(ratios) < 0 < max(ratios)
    texts = [*texts[:8], *EDGE_CASE_TEXTS]
    margins = [
        model.bias
        + sum(w * r * features[h] for h, w, r in zip(hashes, model.weights, ratios))
        for features in map(extract_features, texts)
    ]
    assert predict_scores(spark, model, texts) == pytest.approx(
        [1 / (1 + math.exp(-m)) for m in margins]
    )


def many_insults(dice, number):
    insult = random.Random(number // 2 % 400).choices(string.ascii_lowercase, k=7)
    return f"{generate_text(dice, 12)} {''.join(insult) * (number % 2)}"


def harmless_in_context(dice, number):
    return f"{generate_text(dice, 12)} kill {'process' * (1 - number % 2)}"


def combining_vowels(dice, number):
    words = [
        "".join(dice.choices(["का", "कि", "नी", "टो", "ला", "पे"], k=2))
        for _ in range(12)
    ]
    return " ".join([*words, "टिलूपो" * (number % 2)])


def without_blanks(dice, number):
    prefix, suffix = ("".join(dice.choices("天地山水木火石花", k=12)) for _ in range(2))
    return prefix + "笨瓜" * (number % 2) + suffix


@pytest.mark.parametrize(
    "write, size",
    [
        (many_insults, 16_000),
        (harmless_in_context, 400),
        (combining_vowels, 400),
        (without_blanks, 400),
    ],
)
def test_learns_toxicity_across_vocabularies_contexts_and_scripts(write, size):
    rng = random.Random(0)
    model = learn([(write(rng, n), n % 2) for n in range(size)], ToxicitySettings())
    flagged = model.log_odds([write(rng, n) for n in range(800)]) >= 0
    assert flagged[1::2].mean() > 0.99 and flagged[::2].mean() < 0.01


@pytest.mark.parametrize(
    "screening", [jobs.QUALITY, jobs.TOXICITY], ids=lambda task: task.label
)
def test_edge_case_rows_are_scored_by_text_without_label_leakage(spark, screening):
    rows = make_edge_case_rows()

    def is_held_out(doc_id):
        return (
            zlib.crc32(str(doc_id).encode()) % screening.folds
            == screening.held_out_fold
        )

    def fit_and_score(holdout_label):
        label_rows = [
            (n, holdout_label if is_held_out(n) else n % 2) for n in range(99)
        ]
        label_rows += [(None, 1), (3, None), (4, 7), label_rows[5]]
        labels = table(spark, label_rows, f"doc_id long, {screening.label} int")
        docs = documents(spark, rows, files=1)
        return screening.report(docs, screening.learn(docs, labels)).collect()

    actual = fit_and_score(0)
    scores_by_text = {text: row.score for (_, text), row in zip(rows, actual)}
    assert actual == fit_and_score(1)
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.held_out for row in actual[:-1]] == [
        is_held_out(doc_id) for doc_id, _ in rows[:-1]
    ]
    assert [row.score for row in actual] == [
        scores_by_text[text or ""] for _, text in rows
    ]
    assert all(0 <= row.score <= 1 for row in actual)
    assert all(row.predicted == (row.score >= screening.threshold) for row in actual)


@pytest.mark.parametrize(
    "fit, label, expected",
    [
        (fit_quality, None, 1),
        (fit_quality, 0, 0),
        (fit_toxicity, None, 0),
        (fit_toxicity, 1, 1),
    ],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, fit, label, expected):
    model = fit(
        documents(spark, [(1, "text")]),
        table(spark, [(1, label)], "doc_id long, label int"),
    )
    assert predict_scores(spark, model, ["text", "other", None]) == pytest.approx(
        [expected] * 3, abs=1e-3
    )
    assert jobs.QUALITY.report(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores])
def test_saved_classifier_scores_unlabelled_corpus(spark, tmp_path, job):
    rng = random.Random(0)
    docs, labels = labelled(
        spark, [generate_text(rng, 9) + " wazzock" * (n % 2) for n in range(60)], 1
    )
    for corpus_dir in ("labelled", "new"):
        docs.write.parquet(f"{tmp_path}/{corpus_dir}/documents.parquet")
    job_labels = labels.selectExpr("doc_id", "label AS quality", "label AS toxic")
    job_labels.write.parquet(f"{tmp_path}/labelled/labels.parquet")

    def run_job(corpus_dir, retrain):
        return sorted(
            job(
                spark, f"{tmp_path}/{corpus_dir}", f"{tmp_path}/models", retrain
            ).collect()
        )

    with pytest.raises(RollbookError, match="no classifier"):
        run_job("new", retrain=False)
    predictions = run_job("labelled", retrain=True)
    assert all(
        row.predicted == row.doc_id % 2 for row in predictions if not row.held_out
    )
    assert run_job("new", retrain=False) == predictions


def test_training_examples_are_capped_per_class(spark):
    docs, labels = labelled(spark, [str(n) for n in range(50)])
    assert sorted(examples(docs, labels, 7).groupBy("label").count().collect()) == [
        (0, 7),
        (1, 7),
    ]


def test_preserves_ngrams_across_chunk_boundaries():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abcdefgé🙂", k=size)) for size in (150_000, 0, 65_534, 9)
    ]
    actual = [set() for _ in texts]
    for chunk in iter_char_chunks(texts):
        for hashes, valid_mask in ngram_hashes(chunk.codes, chunk.room, [9]):
            for text_idx, h in zip(
                chunk.owners[valid_mask].tolist(), hashes[valid_mask].tolist()
            ):
                actual[text_idx].add(h)
    padded = [f" {text} " for text in texts]
    expected = [{text[i : i + 9] for i in range(len(text) - 8)} for text in padded]
    assert list(map(len, actual)) == list(map(len, expected))
