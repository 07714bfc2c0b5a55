"""Test tokenization, packing, shards and the separator scan against reference implementations."""

from __future__ import annotations

import hashlib
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rollbook.errors import RollbookError, WriteConflictError
from rollbook.llm import jobs, packing, tokens
from rollbook.llm.corpus import read_table
from rollbook.llm.packing import Piece, SumOfSquaresPacker, iter_packed_sequences
from rollbook.llm.shards import ShardLayout, permute_indices, read_shards, write_shards
from rollbook.llm.token_counts import document_lengths
from rollbook.llm.tokens import Tokenizer, tokenizer_path
from tests.compare import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    splitmix64_mix,
    table,
)
from tests.tables import settings as session_settings

FRAGMENTS = [
    *"ab Z'st\n\t\r.,!1é\u0301\u00a0\u2003\u0085Σİ漢가🙂|",
    "  ",
    "<|endoftext|>",
    " the",
]
SEQUENCES_SCHEMA = "ids binary, doc_ids array<long>"


@cache
def both_tokenizers(name, match_specials):
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    reference.encode_special_tokens = not match_specials
    return Tokenizer.load(tokenizer_path(name), 1, match_specials), reference


def ids_of(text, name=jobs.VOCABULARY, match_specials=True):
    _, reference = both_tokenizers(name, match_specials)
    return [*reference.encode(text or "", add_special_tokens=False).ids, 1]


def whole(number, size):
    return Piece(number, 0, size, np.arange(size))


@pytest.mark.parametrize("name", [jobs.VOCABULARY, "byte_bpe_50k.json"])
@pytest.mark.parametrize("match_specials", [True, False])
@settings(max_examples=60, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=20
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, match_specials, texts):
    texts = [*texts, *EDGE_CASE_TEXTS]
    encoded = both_tokenizers(name, match_specials)[0].encode(
        pa.array(["skipped", *texts])[1:]
    )
    actual = [np.frombuffer(buffer, "<u2").tolist() for buffer in encoded.to_pylist()]
    assert actual == [ids_of(text, name, match_specials) for text in texts]


def test_word_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 1)
    tokenizer = both_tokenizers(jobs.VOCABULARY, True)[0]
    texts = pa.array(EDGE_CASE_TEXTS)
    assert tokenizer.encode(texts) == tokenizer.encode(texts)


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    tokenizers.Tokenizer(tokenizers.models.WordLevel({"?": 0}, "?")).save(
        str(tmp_path / "t.json")
    )
    with pytest.raises(RollbookError, match="across words"):
        Tokenizer.load(str(tmp_path / "t.json"), 0)


def test_every_placement_minimises_the_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(12)

    def placement_cost(level, size):
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    for doc_id in range(3000):
        size = rng.choice([1, 2, 5, 5, 7, 8, 9, 12])
        levels = [
            level for level in range(13 - size) if level == 0 or packer.counts[level]
        ]
        assert packer.best_level(size) == min(
            levels, key=lambda level: (placement_cost(level, size), -level)
        )
        list(packer.place(whole(doc_id, size)))


@settings(deadline=None, database=None)
@given(
    sizes=st.lists(st.integers(1, 40)),
    max_open=st.sampled_from([3, 999]),
    fill=st.booleans(),
)
def test_packing_emits_every_token_exactly_once(sizes, max_open, fill):
    sequences = list(
        iter_packed_sequences(map(whole, range(len(sizes)), sizes), 16, max_open, fill)
    )
    lengths = [sum(len(piece.ids) for piece in sequence) for sequence in sequences]
    pieces = sorted(
        (piece for sequence in sequences for piece in sequence),
        key=lambda piece: piece[:2],
    )
    assert [n for piece in pieces for n in piece.ids] == [
        n for size in sizes for n in range(size)
    ]
    assert (
        all(piece.ids[0] == piece.start for piece in pieces)
        and max(lengths, default=0) <= 16
    )
    if not fill:
        assert len(pieces) == sum(-(-size // 16) for size in sizes)
    elif max_open > len(sizes):
        assert sum(length < 16 for length in lengths) <= 1


def test_edge_case_rows_are_packed_without_gaps_or_overlaps(spark):
    rows = make_edge_case_rows()
    pieces_df = jobs.packing_list(documents(spark, rows))
    assert "Exchange" not in get_query_plan(pieces_df)
    expected = {(doc_id, len(ids_of(text))): ids_of(text) for doc_id, text in rows}
    token_counts = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        positions = range(piece.start, piece.start + piece.length)
        ids = np.frombuffer(piece.ids, "<u4")
        token_counts.update(
            (piece.doc_id, position, token)
            for position, token in zip(positions, ids, strict=True)
        )
        assert (piece.doc_id, piece.doc_tokens) in expected
        assert piece.ids_crc32 == zlib.crc32(ids.tobytes())
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert token_counts == Counter(
        (n, *token) for n, text in rows for token in enumerate(ids_of(text))
    )
    assert (
        max(sequence_lengths.values()) == 2048
        and sum(size < 2048 for size in sequence_lengths.values()) <= 3
    )
    assert jobs.packing_list(documents(spark, [])).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(permute_indices(np.arange(size), size, "key")) == list(range(size))


def test_permutation_matches_cycle_walking_feistel_network():
    def permute_index(index):
        left, right = divmod(index, 32)
        for subkey in struct.unpack("<8Q", hashlib.shake_128(b"key").digest(64)):
            left, right = right, left ^ splitmix64_mix(right + subkey) % 32
        return (
            candidate
            if (candidate := 32 * left + right) < 300
            else permute_index(candidate)
        )

    assert permute_indices(np.arange(300), 300, "key").tolist() == list(
        map(permute_index, range(300))
    )


def test_permutation_is_uncorrelated_and_deterministic_per_key():
    indices = np.arange(20_000)
    perm_a, perm_b = (permute_indices(indices, len(indices), key) for key in "ab")
    assert np.array_equal(
        perm_a[7000:], permute_indices(indices[7000:], len(indices), "a")
    )
    assert (
        np.abs(
            np.corrcoef([indices, perm_a, perm_b, np.roll(perm_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


def test_shards_match_index_and_reads_resume_from_any_slot(spark, tmp_path):
    sequences = [[n + 70_000] * (n % 5) for n in range(40)] + [[1, 2], [1, 2]]
    rows = [(np.array(ids, "<u4").tobytes(), [n]) for n, ids in enumerate(sequences)]
    input_df = table(spark, [*rows, (None, None)], SEQUENCES_SCHEMA)
    folder = tmp_path / "a b+c"
    layout = ShardLayout(length=4, dtype="<u4", pad_id=9, per_shard=4)

    index = sorted(write_shards(input_df, str(folder), "key", layout).collect())

    shard_bytes = b"".join(file.read_bytes() for file in sorted(folder.glob("*.bin")))
    slots = np.frombuffer(shard_bytes, "<u4").reshape(43, 4).tolist()
    for slot, entry in enumerate(index):
        ids = sequences[entry.doc_ids[0]] if entry.doc_ids else []
        record = (folder / entry.file).read_bytes()[entry.byte_offset :][:16]
        assert (entry.slot, entry.n_tokens, entry.crc32) == (
            slot,
            len(ids),
            zlib.crc32(record),
        )
        assert slots[slot] == [*ids, 9, 9, 9, 9][:4]
    assert sorted(entry.doc_ids or [42] for entry in index) == [[n] for n in range(43)]
    for start_slot in (0, 18, 99):
        assert (
            read_shards(spark, str(folder), start_slot).collect()
            == list(enumerate(slots))[start_slot:]
        )
    with pytest.raises(WriteConflictError):
        write_shards(input_df, str(folder), "key", layout)


def test_shards_are_unreadable_after_failed_write_and_readable_after_empty_write(
    spark, tmp_path
):
    layout = ShardLayout(length=2)
    folder = str(tmp_path)
    with pytest.raises(PythonException, match="more than 2 ids"):
        write_shards(
            table(spark, [(bytes(6), [])], SEQUENCES_SCHEMA), folder, "key", layout
        )
    with pytest.raises(RollbookError, match="no finished shards"):
        read_shards(spark, folder)
    assert (
        write_shards(table(spark, [], SEQUENCES_SCHEMA), folder, "key", layout).count()
        == 0
    )
    assert read_shards(spark, folder).count() == 0


def test_shards_are_independent_of_row_order_and_partitioning(
    spark, tmp_path, monkeypatch
):
    def build_shards(num_files, num_partitions):
        folder = tmp_path / str(num_files)
        documents_df = documents(spark, rng.sample(rows, len(rows))).repartition(
            num_files
        )
        documents_df.write.parquet(f"{folder}/documents.parquet")
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            index = sorted(
                jobs.training_shards(spark, str(folder), f"{folder}/out").collect()
            )
        return index, [file.read_bytes() for file in sorted(folder.glob("out/*.bin"))]

    rng = random.Random(0)
    rows = [
        *make_edge_case_rows(),
        *[(n, generate_text(rng, rng.randint(1, 400))) for n in range(100, 300)],
    ]
    monkeypatch.setattr(packing, "_SMALLEST_LOT_BYTES", 50_000)

    index, content = build_shards(num_files=1, num_partitions="2")

    assert build_shards(num_files=8, num_partitions="5") == (index, content)
    total_tokens = sum(len(ids_of(text, match_specials=False)) for _, text in rows)
    assert sum(entry.n_tokens for entry in index) == total_tokens


def test_training_shards_contain_every_corpus_token(spark, small, tmp_path):
    index = sorted(jobs.training_shards(spark, small, str(tmp_path)).collect())
    slots = read_shards(spark, str(tmp_path)).collect()
    actual = Counter(
        n for entry, slot in zip(index, slots) for n in slot.ids[: entry.n_tokens]
    )
    texts = [row.text for row in read_table(spark, small, "documents").collect()]
    assert actual == Counter(n for text in texts for n in [*ids_of(text)[:-1], 49407])


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u4", 7), ("<u2", 1 << 20)]
)
def test_scan_finds_documents_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    rng = random.Random(0)
    # Adjacent IDs 256 and 1 contain the bytes of separator 257; unaligned matches must be ignored.
    files = {
        "a b+c.bin": rng.choices([257, 256, 1, 5], k=300),
        "empty.bin": [],
        "ends.bin": [257, 257, 257],
        "long.bin": [5] * 50 + [257],
        "open.bin": [5] * 21,
    }
    expected = []
    for name, ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(ids, dtype).tobytes() + b"\x01" * (len(ids) == 21)
        )
        start = 0
        for position, token in enumerate([*ids, None]):
            if token == 257 or (token is None and position > start):
                expected.append(
                    (len(expected), name, start, position - start, token == 257)
                )
                start = position + 1
    (tmp_path / "notes.txt").write_text("no tokens")
    assert (
        sorted(
            document_lengths(spark, str(tmp_path), 257, dtype, block_tokens).collect()
        )
        == expected
    )


def test_scan_handles_nested_paths_and_special_characters(spark, tmp_path):
    folder = tmp_path / "50% a+b"
    names = ["100%.bin", "a%20b.bin", "books/0.bin", "lang=é/deep/0.bin", "web/0.bin"]
    for size, name in enumerate(names):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        np.array([5] * size + [0], "<u2").tofile(folder / name)
    actual = document_lengths(spark, f"{folder}/", 0).collect()
    assert sorted(actual) == [(n, name, 0, n, True) for n, name in enumerate(names)]


def test_scan_returns_no_documents_without_token_files(spark, tmp_path):
    assert document_lengths(spark, str(tmp_path), 0).count() == 0
