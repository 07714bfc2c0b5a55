"""Build word shingle sets for documents and count the shingles unique to each document."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from rollbook.llm.batches import (
    Batches,
    groups,
    map_batches,
    mixed,
    sizes_to_offsets,
    run_starts,
    slice_text_batches,
)
from rollbook.llm.corpus import ensure_parallelism

_SHINGLE_BATCH_BYTES = 4 << 20
_SHINGLES_PER_BUCKET = 2_000_000
_DOCUMENTS_PER_BUCKET = 16_384
# Typical length of a word plus its separator. The minimum is 2, which bounds the bucket size.
_BYTES_PER_SHINGLE = 5
# A summary (the "cards" column) holds a document's id, set size and both halves of its set digest.
_LONGS_PER_SUMMARY = 4


class ShingleSets(NamedTuple):
    """Sorted 64-bit shingle ``hashes`` of each text, concatenated, with per-text set ``sizes``."""

    hashes: np.ndarray
    sizes: np.ndarray


def shingle(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct ``width``-word shingles of each text.

    A text with fewer words forms a single shingle. Texts are ASCII-lowercased and split on ASCII
    whitespace.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(non_empty).cast(pa.binary()).dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    word_hashes = np.append(
        word_hashes[encoded.indices.to_numpy()], np.zeros(width, np.uint64)
    )
    text_idx = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()

    words_left = np.cumsum(np.bincount(text_idx))[text_idx] - np.arange(len(text_idx))
    hashes = np.zeros(len(text_idx), np.uint64)
    for step in range(width):
        hashes = mixed(
            hashes + word_hashes[step : step + len(text_idx)] * (words_left > step)
        )
    is_shingle_start = (words_left >= width) | run_starts(text_idx)
    hashes = hashes[is_shingle_start].view(np.int64)
    text_idx = text_idx[is_shingle_start]
    for start, stop in pairwise([*np.flatnonzero(run_starts(text_idx)), len(text_idx)]):
        hashes[start:stop].sort()
    is_first = run_starts(text_idx, hashes)
    return ShingleSets(
        hashes[is_first], np.bincount(text_idx[is_first], minlength=len(texts))
    )


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id`` with its array of hashed ``shingles``."""
    return map_batches(
        docs, partial(_shingle_batches, width), "doc_id long, shingles array<long>"
    )


def set_summaries(docs: DataFrame, width: int) -> DataFrame:
    """Summarize the shingle set of each distinct ``doc_id``.

    Returns the set ``size``, a 128-bit ``digest`` that is identical for equal sets, and
    ``private``, a lower bound on the number of shingles that appear in no other document.

    This is the only step that shuffles every shingle in the corpus, so hashes are reduced to a
    bucket plus a 32-bit key and packed into arrays. A collision can make a private shingle look
    shared, but never the reverse. A shingle shared by several documents in a slice is emitted once,
    which avoids hot keys. Sizes and digests go through the same shuffle in the ``cards`` column, so
    one shingling pass produces all three outputs.
    """
    num_docs, text_bytes = docs.agg(count("*"), F.sum(octet_length("text") + 1)).first()
    num_key_buckets = max(
        math.ceil((text_bytes or 0) / _BYTES_PER_SHINGLE / _SHINGLES_PER_BUCKET), 1
    )
    num_doc_buckets = max(math.ceil(num_docs / _DOCUMENTS_PER_BUCKET), 1)
    counts_schema = (
        "bucket int, cards array<long>, owners array<long>, counts array<int>"
    )
    keys_df = map_batches(
        ensure_parallelism(docs),
        partial(_emit_bucketed_keys, width, num_key_buckets),
        f"{counts_schema}, keys array<int>, shared array<int>",
    )
    counts_df = map_batches(
        _repartition_by_bucket(keys_df, num_key_buckets),
        partial(_count_private_keys, num_doc_buckets),
        counts_schema,
    )
    summary_schema = "doc_id long, size long, digest binary, private long"
    return map_batches(
        _repartition_by_bucket(counts_df, num_doc_buckets),
        _sum_private_counts,
        summary_schema,
    )


def _shingle_batches(width: int, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, _SHINGLE_BATCH_BYTES):
        hashes, sizes = shingle(batch["text"], width)
        sets = pa.ListArray.from_arrays(sizes_to_offsets(sizes), hashes)
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": sets})


def _emit_bucketed_keys(width: int, buckets: int, batches: Batches) -> Batches:
    """Emit one row of shingle keys per slice and bucket.

    ``keys`` holds those found in only one document of the slice, grouped by document. ``shared``
    holds the rest.
    """
    for batch in slice_text_batches(batches, _SHINGLE_BATCH_BYTES):
        hashes, sizes = shingle(batch["text"], width)
        is_unique = _singleton_mask(hashes)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)[is_unique]
        bucket, keys, doc_ids = _sort_by_key(
            *_split_hashes(hashes[is_unique], buckets), doc_ids
        )
        shared_bucket, shared = _sort_by_key(
            *_split_hashes(np.unique(hashes[~is_unique]), buckets)
        )
        runs = np.flatnonzero(run_starts(bucket, doc_ids))
        summaries = _pack_summaries(
            batch["doc_id"].to_numpy(), ShingleSets(hashes, sizes)
        )
        summary_bucket, summaries = _sort_by_key(
            _bucket_for_doc_ids(summaries[:, 0], buckets), summaries
        )
        bucket_ids = np.unique(
            np.concatenate([bucket[run_starts(bucket)], shared_bucket, summary_bucket])
        )
        yield pa.record_batch(
            {
                "bucket": bucket_ids.astype(np.int32),
                "cards": _lists(
                    bucket_ids,
                    summary_bucket.repeat(_LONGS_PER_SUMMARY),
                    summaries.ravel(),
                ),
                "owners": _lists(bucket_ids, bucket[runs], doc_ids[runs]),
                "counts": _lists(
                    bucket_ids,
                    bucket[runs],
                    np.diff(runs, append=len(keys)).astype("i4"),
                ),
                "keys": _lists(bucket_ids, bucket, keys),
                "shared": _lists(bucket_ids, shared_bucket, shared),
            }
        )


def _count_private_keys(homes: int, batches: Batches) -> Batches:
    """Count each document's keys that occur exactly once in their bucket.

    The partial counts are hashed by document id into ``homes`` buckets for the final aggregation.
    """
    columns = ("cards", "owners", "counts", "keys", "shared")
    for summaries, doc_ids, counts, keys, shared in _buckets(batches, *columns):
        is_unique = _singleton_mask(np.concatenate([keys, shared]))[: len(keys)]
        private_counts = np.diff(
            sizes_to_offsets(is_unique)[sizes_to_offsets(counts)]
        ).astype(np.int32)
        doc_ids = doc_ids[private_counts > 0]
        private_counts = private_counts[private_counts > 0]
        doc_bucket, doc_ids, private_counts = _sort_by_key(
            _bucket_for_doc_ids(doc_ids, homes), doc_ids, private_counts
        )
        summaries = summaries.reshape(-1, _LONGS_PER_SUMMARY)
        summary_bucket, summaries = _sort_by_key(
            _bucket_for_doc_ids(summaries[:, 0], homes), summaries
        )
        bucket_ids = np.union1d(doc_bucket[run_starts(doc_bucket)], summary_bucket)
        yield pa.record_batch(
            {
                "bucket": bucket_ids.astype(np.int32),
                "cards": _lists(
                    bucket_ids,
                    summary_bucket.repeat(_LONGS_PER_SUMMARY),
                    summaries.ravel(),
                ),
                "owners": _lists(bucket_ids, doc_bucket, doc_ids),
                "counts": _lists(bucket_ids, doc_bucket, private_counts),
            }
        )


def _sum_private_counts(batches: Batches) -> Batches:
    for summaries, count_doc_ids, counts in _buckets(
        batches, "cards", "owners", "counts"
    ):
        summaries = summaries.reshape(-1, _LONGS_PER_SUMMARY)
        doc_ids, sizes, digests = _sort_by_key(
            summaries[:, 0], summaries[:, 1], summaries[:, 2:]
        )
        private_counts = np.bincount(
            np.searchsorted(doc_ids, count_doc_ids), counts, len(doc_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "size": sizes,
                "digest": [digest.tobytes() for digest in digests],
                "private": private_counts.astype(np.int64),
            }
        )


def _pack_summaries(doc_ids: np.ndarray, sets: ShingleSets) -> np.ndarray:
    bounds = pairwise(sizes_to_offsets(sets.sizes))
    digests = b"".join(
        xxhash.xxh3_128_digest(sets.hashes[start:stop]) for start, stop in bounds
    )
    return np.column_stack(
        [doc_ids, sets.sizes, np.frombuffer(digests, np.int64).reshape(-1, 2)]
    )


def _bucket_for_doc_ids(doc_ids: np.ndarray, num_buckets: int) -> np.ndarray:
    return _split_hashes(mixed(doc_ids.view(np.uint64)), num_buckets)[0]


def _repartition_by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    num_partitions = min(
        buckets, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.repartitionById(
        num_partitions, col("bucket") % num_partitions
    ).sortWithinPartitions("bucket")


def _buckets(batches: Batches, *columns: str) -> Iterator[list[np.ndarray]]:
    """Yield one flattened array per column for each bucket."""
    for _, bucket_batches in groups(batches, "bucket"):
        table = pa.Table.from_batches(bucket_batches)
        yield [pc.list_flatten(table[column]).to_numpy() for column in columns]


def _split_hashes(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into a bucket (from the high 32 bits) and a key (the low 32 bits)."""
    bucket = (hashes.view(np.uint64) >> 32) * buckets >> 32
    return bucket.astype(np.min_scalar_type(buckets)), hashes.astype(np.int32)


def _sort_by_key(key: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(key, kind="stable")
    return [column[order] for column in (key, *columns)]


def _lists(bucket_ids: np.ndarray, bucket: np.ndarray, values: np.ndarray) -> pa.Array:
    """Group ``values`` into one list per bucket id. The values must be sorted by ``bucket``."""
    return pa.ListArray.from_arrays(
        np.append(np.searchsorted(bucket, bucket_ids), len(bucket)), values
    )


def _singleton_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    starts = np.append(run_starts(values[order]), True)
    is_unique = np.empty(len(values), bool)
    is_unique[order] = starts[:-1] & starts[1:]
    return is_unique
