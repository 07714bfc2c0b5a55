"""Pack documents into training sequences with the sum-of-squares bin packing algorithm.

The packer tracks the number of open sequences at each fill level. Each document is placed to
minimize the sum of the squared counts, which keeps gaps of all sizes available for later documents
(Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006). The algorithm is online,
so each task packs its documents as it tokenizes them. Packing needs no shuffle unless the output
must be independent of the input's storage layout.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    substring,
    xxhash64,
)

from rollbook.llm.batches import Batches, groups, map_batches, slice_text_batches
from rollbook.llm.corpus import select_id_and_text, ensure_parallelism
from rollbook.llm.tokens import Tokenizer

# The low bits of a sequence id are a zero-based index within a bucket; the high bits identify it.
SEQUENCE_BITS = 33

# Bucket sizes in reproducible mode. Small corpora use smaller buckets to still get a few dozen.
_LARGEST_LOT_BYTES = 128 << 20
_SMALLEST_LOT_BYTES = 2 << 20
_FEW_LOTS = 48
_TOKENIZE_BATCH_BYTES = 4 << 20
_TOKENS_PER_BATCH = 1 << 20
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))


class Piece(NamedTuple):
    """A slice of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, offset: int, length: int) -> Piece:
        """Return a copied slice, so a buffered remainder does not keep its document in memory."""
        return self._replace(
            start=self.start + offset, ids=self.ids[offset : offset + length].copy()
        )


def pack(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    max_open: int = 16_384,
    fill_gaps: bool = True,
    reproducible: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` (bytes, unpadded) and
    ``pieces``. Empty input produces no sequences.

    Every document ends with the EOS token, so null or empty text yields one token. All rows are
    packed, including those with a null or duplicate ``doc_id``. A document longer than ``capacity``
    is split into full sequences and a remainder. All open sequences are flushed when their count
    reaches ``max_open`` and at the end of each bucket. With ``fill_gaps``, a flush splits the
    shortest sequences to fill the others, leaving at most one partial sequence. Otherwise, a
    document that fits in one sequence is never split.

    By default, each input partition is one bucket. With ``reproducible``, documents are shuffled
    into buckets by content hash, so the output is independent of file layout, partitioning and
    core count.
    """
    if capacity < 1 or max_open < 1:
        raise ValueError("capacity and max_open must be positive")
    texts = select_id_and_text(docs)
    if reproducible:
        bucketed_df = _assign_stable_buckets(texts)
    else:
        bucketed_df = ensure_parallelism(texts).withColumn("lot", spark_partition_id())
    # Sort so that task retries produce the same packing. Ordering by hash keeps documents that are
    # stored by length from reaching the packer in that order.
    sorted_df = bucketed_df.sortWithinPartitions("lot", xxhash64("doc_id"), "text")
    fields = ", ".join(f"{name} long" for name in _PIECE_FIELDS)
    return map_batches(
        sorted_df,
        partial(_pack_buckets, tokenizer, capacity, max_open, fill_gaps),
        f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{fields}>>",
    )


def explode_pieces(sequences: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per piece, with its ``ids``, document ``start`` and sequence ``offset``."""
    pieces_df = sequences.select("sequence_id", inline("pieces"), "ids")
    byte_offset, byte_length = (
        col(name).cast("int") * tokenizer.width for name in ("offset", "length")
    )
    return pieces_df.withColumn("ids", substring("ids", byte_offset + 1, byte_length))


class SumOfSquaresPacker:
    """Online bin packer that tracks open sequences by fill level."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self.open = 0
        self._waiting: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the best fill level for ``size`` more tokens, or 0 to start a new sequence.

        Removing one of n sequences from a level changes the sum of squares by 1 - 2n, and adding
        one by 2n + 1. Empty and full sequences are not counted. Ties go to the highest level.
        """
        source_counts = self.counts[: self.capacity - size + 1]
        deltas = 2 * (self.counts[size:] - source_counts) + 2
        deltas[0] -= 1
        deltas[-1] -= 1
        deltas[1:][source_counts[1:] == 0] = np.iinfo(np.int32).max
        return len(deltas) - 1 - int(deltas[::-1].argmin())

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece to a sequence at the best fill level, and yield the sequence if full."""
        level = self.best_level(len(piece.ids))
        sequence = []
        if level:
            sequence = self._waiting[level].pop()
            self._count(level, -1)
        sequence.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            yield sequence
        else:
            self._waiting[level].append(sequence)
            self._count(level, 1)

    def close(self, fill_gaps: bool) -> Iterator[list[Piece]]:
        """Flush all open sequences in descending order of fill level."""
        levels = sorted(self._waiting)
        remaining = deque(
            (level, seq) for level in levels for seq in self._waiting.pop(level)
        )
        self.counts[:], self.open = 0, 0
        filler_pieces: list[Piece] = []
        while remaining:
            level, sequence = remaining.pop()
            while fill_gaps and level < self.capacity and (filler_pieces or remaining):
                filler_pieces = filler_pieces or remaining.popleft()[1]
                piece = filler_pieces.pop()
                gap = self.capacity - level
                if len(piece.ids) > gap:
                    filler_pieces.append(piece.part(gap, self.capacity))
                sequence.append(piece.part(0, gap))
                level += len(sequence[-1].ids)
            yield sequence
        if filler_pieces:
            yield filler_pieces

    def _count(self, level: int, delta: int) -> None:
        self.counts[level] += delta
        self.open += delta


def iter_packed_sequences(
    documents: Iterable[Piece], capacity: int, max_open: int, fill_gaps: bool
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents, yielding each sequence as soon as it is complete."""
    packer = SumOfSquaresPacker(capacity)
    for document in documents:
        for start in range(0, len(document.ids), capacity):
            yield from packer.place(document.part(start, capacity))
        if packer.open >= max_open:
            yield from packer.close(fill_gaps)
    yield from packer.close(fill_gaps)


def _assign_stable_buckets(texts: DataFrame) -> DataFrame:
    """Partition by a bucket id (``lot``) derived only from row content and total text size."""
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_buckets = math.ceil(
        max(
            total_bytes / _LARGEST_LOT_BYTES,
            min(total_bytes / _SMALLEST_LOT_BYTES, _FEW_LOTS),
        )
    )
    bucket_id = pmod(xxhash64("text", "doc_id"), lit(num_buckets)).cast("int")
    num_partitions = min(
        num_buckets, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return texts.withColumn("lot", bucket_id).repartitionById(
        num_partitions, col("lot") % num_partitions
    )


def _pack_buckets(
    tokenizer: Tokenizer,
    capacity: int,
    max_open: int,
    fill_gaps: bool,
    batches: Batches,
) -> Batches:
    for bucket_id, bucket_batches in groups(batches, "lot"):
        sequences = iter_packed_sequences(
            _tokenize_documents(tokenizer, bucket_batches),
            capacity,
            max_open,
            fill_gaps,
        )
        next_id = bucket_id << SEQUENCE_BITS
        while chunk := list(islice(sequences, max(_TOKENS_PER_BATCH // capacity, 1))):
            ids = [
                b"".join(piece.ids.tobytes() for piece in sequence)
                for sequence in chunk
            ]
            yield pa.record_batch(
                {
                    "sequence_id": next_id + np.arange(len(chunk)),
                    "n_tokens": [len(encoded) // tokenizer.width for encoded in ids],
                    "ids": ids,
                    "pieces": pa.array(
                        [list(_iter_piece_metadata(sequence)) for sequence in chunk],
                        _PIECES,
                    ),
                }
            )
            next_id += len(chunk)


def _tokenize_documents(tokenizer: Tokenizer, batches: Batches) -> Iterator[Piece]:
    for batch in slice_text_batches(batches, _TOKENIZE_BATCH_BYTES):
        for doc_id, encoded in zip(
            batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"])
        ):
            ids = np.frombuffer(encoded.as_buffer(), tokenizer.dtype)
            yield Piece(doc_id, 0, len(ids), ids)


def _iter_piece_metadata(sequence: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        yield piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset
        offset += len(piece.ids)
