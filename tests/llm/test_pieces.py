"""Tests for lattice-based SentencePiece tokenization against the SentencePiece library."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from rollbook.llm import jobs
from rollbook.llm.corpus import read_table
from rollbook.llm.piece_model import PieceModel
from rollbook.llm.pieces import decode, encode
from rollbook.llm.tokens import tokenizer_path
from tests.llm.corpus import documents, make_edge_case_rows, table


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_path(jobs.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(jobs.PIECE_MODEL))


def assert_encoding_matches(library, rows, result):
    expected = [
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert Counter(
        (n, tuple(ids), round_trips) for n, ids, round_trips in result.collect()
    ) == Counter(
        (n, tuple(ids), library.decode(ids) == text) for n, ids, text in expected
    )


def test_corpus_token_ids_match_library(spark, small, library):
    rows = read_table(spark, small, "documents").select("doc_id", "text").collect()
    assert_encoding_matches(library, rows, jobs.piece_ids(spark, small))


def test_edge_case_rows_and_ties_match_library_across_regions(spark, model, library):
    rng = random.Random(0)
    repeated_texts = [
        unit * n + "x" * (n % 2)
        for unit in (" ", "=", "a", "th", "\r")
        for n in range(36)
    ]
    unspaced_texts = [
        library.decode(rng.choices(range(259, 32_000), k=40)).replace(" ", "")
        for _ in repeated_texts
    ]
    rows = [*make_edge_case_rows(), *enumerate(repeated_texts + unspaced_texts, 100)]
    assert_encoding_matches(
        library, rows, encode(documents(spark, rows, 5), model, region_bytes=20_000)
    )


def test_words_shared_across_regions_match_library(spark, model, library):
    rows = [(n, f"words that all share and number{n}") for n in range(16)]
    assert_encoding_matches(
        library, rows, encode(documents(spark, rows, 8), model, region_bytes=200)
    )


def test_very_long_words_match_library_and_round_trip(spark, model, library):
    rng = random.Random(0)
    random_words = [
        "".join(rng.choices(alphabet, k=5000)) for alphabet in ("ACGT", "etaoin", "-=")
    ]
    rows = list(
        enumerate(
            ["a" * 3000, " " * 1100 + "x", "б" + "на" * 700, "=" * 257, *random_words]
        )
    )
    encoded_df = encode(spark.createDataFrame(rows, "doc_id long, text string"), model)
    assert_encoding_matches(library, rows, encoded_df)
    assert (
        sorted(encoded_df.select("doc_id", decode(spark, "ids", model)).collect())
        == rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encodes_empty_corpus_and_empty_documents(spark, model, library, rows):
    assert_encoding_matches(library, rows, encode(documents(spark, rows), model))


def test_unigram_model_token_ids_match_library(spark, tmp_path):
    # The pieces and their scores are synthetic. Sums of these scores are exact in float32.
    rng, model_proto = random.Random(0), ModelProto()
    model_proto.normalizer_spec.name = "identity"
    model_proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    candidate_pieces = [
        "".join(chars) for size in (2, 3, 4) for chars in product("abc", repeat=size)
    ]
    for piece in [*"▁abc", "▁a", "▁ab", "c▁b", *rng.sample(candidate_pieces, 40)]:
        model_proto.pieces.add(piece=piece, score=-rng.randint(64, 512) / 64)
    path = tmp_path / "unigram.model"
    path.write_bytes(model_proto.SerializeToString())
    rows = [(n, "".join(rng.choices("aaabbbccc é", k=n))) for n in range(80)]
    rows += [(n, "".join(rng.choices("abc", k=n))) for n in range(250, 1500, 125)]

    result = encode(documents(spark, rows), PieceModel.load(str(path)))

    assert_encoding_matches(SentencePieceProcessor(model_file=str(path)), rows, result)


def test_decode_handles_null_control_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    rows = enumerate(
        [
            None,
            [],
            [1, *hello_ids, 2],
            [*hello_ids, 99_999, None],
            [*hello_ids, 3 + 0xFF],
        ]
    )
    decoded_df = table(spark, rows, "n int, ids array<int>").select(
        "n", decode(spark, "ids", model)
    )
    texts = [text for _, text in sorted(decoded_df.collect())]
    assert texts == [None, "", "Hello", "Hello ⁇  ⁇ ", "Hello\ufffd"]
