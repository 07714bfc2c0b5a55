"""Tests for running corpus jobs from the CLI. The texts and token ids are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rollbook.llm import jobs
from rollbook.llm.__main__ import main
from rollbook.llm.tokens import Tokenizer, tokenizer_path
from tests.llm.corpus import documents, generate_text, table


def run(spark, job, base_dir, *options):
    main([job, "--source", f"{base_dir}/in", "--output", f"{base_dir}/out", *options])
    return spark.read.parquet(f"{base_dir}/out")


def test_fingerprints_documents(spark, tmp_path):
    rows = [
        (1, "one two three four"),
        (2, "One two  three four"),
        (3, "five six"),
        (4, None),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/in/documents.parquet")
    fingerprints = dict(
        run(spark, "document_fingerprints", tmp_path, "--set", "k=4").collect()
    )
    assert (
        fingerprints[1] == fingerprints[2] != fingerprints[3] != fingerprints[4] == ""
    )


def test_counts_tokens_per_document_in_token_files(spark, tmp_path):
    tokenizer = Tokenizer.load(tokenizer_path(jobs.VOCABULARY), jobs.END_OF_TEXT)
    end_id = tokenizer.end_id
    (tmp_path / "in").mkdir()
    np.array([5, 6, 7, end_id, end_id, 8], tokenizer.dtype).tofile(
        tmp_path / "in" / "tokens.bin"
    )
    result = run(spark, "token_file_counts", tmp_path).select(
        "start", "n_tokens", "terminated"
    )
    assert sorted(result.collect()) == [(0, 3, True), (4, 0, True), (5, 1, False)]


def test_later_run_reuses_saved_whitening_transform(spark, tmp_path):
    vectors = (
        np.random.default_rng(0).normal(size=(200, 3))
        @ [[3, 1, 0], [0, 2, 1], [0, 0, 1]]
        + 5
    )
    rows = [*enumerate(vectors.tolist()), (200, None), (201, [1.0, float("nan"), 0.0])]
    for name, batch in (("first", rows), ("later", rows[195:])):
        embeddings_df = table(spark, batch, "vec_id long, embedding array<double>")
        embeddings_df.write.parquet(f"{tmp_path}/{name}/in/embeddings.parquet")
    model_args = ("--set", f"model_path={tmp_path}/models")

    def run_whitening(name, *options):
        result = run(spark, "whitened_vectors", tmp_path / name, *model_args, *options)
        return dict(result.select("vec_id", "embedding").collect())

    with pytest.raises(SystemExit):
        run_whitening("later", "--set", "retrain=false")
    first = run_whitening("first")
    later = run_whitening("later", "--set", "retrain=false")

    matrix = np.array([first[n] for n in range(200)])
    assert matrix.T @ matrix / 200 == pytest.approx(np.eye(3), abs=1e-9)
    assert np.array([later[n] for n in range(195, 200)]) == pytest.approx(matrix[195:])
    assert later[200] is later[201] is None


def test_saved_importance_model_selects_same_documents_without_target(spark, tmp_path):
    rng = random.Random(0)
    docs = documents(spark, [(n, generate_text(rng, 30)) for n in range(60)])
    for name in ("first", "later"):
        docs.write.parquet(f"{tmp_path}/{name}/in/documents.parquet")
    docs.where("doc_id < 9").write.parquet(f"{tmp_path}/first/in/benchmark.parquet")
    model_args = ("--set", f"model_path={tmp_path}/models")

    first = run(
        spark,
        "selected_documents",
        tmp_path / "first",
        *model_args,
        "--set",
        "longest_ngram=2",
    )
    later = run(
        spark,
        "selected_documents",
        tmp_path / "later",
        *model_args,
        "--set",
        "retrain=false",
    )

    ranked_df = jobs.importance_sample(
        spark, f"{tmp_path}/first/in", longest_ngram=2
    ).dropna()
    expected = sorted(docs.join(ranked_df, "doc_id", "left_semi").collect())
    assert (
        sorted(first.collect()) == sorted(later.collect()) == expected
        and len(expected) == 6
    )
