"""Sample documents that resemble a target, using importance resampling on hashed word n-grams.

The corpus and the target are each modeled as a distribution of n-grams over a fixed number of hash
buckets. A document's weight is the mean log ratio of the two over its n-grams. Taking the top
weights after adding Gumbel noise samples without replacement (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). Logarithms are stored as fixed-point integers
(thousandths), so sums are order-independent. Texts are scanned twice and never shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    lit,
    log,
    sha2,
    substring,
    when,
)

from rollbook.llm.batches import (
    Batches,
    map_batches,
    sizes_to_offsets,
    slice_text_batches,
)
from rollbook.llm.corpus import (
    select_id_and_text,
    ensure_parallelism,
    deduplicate_by_key,
)
from rollbook.llm.supervision import from_npz, to_npz
from rollbook.operators.running import RunningAggregate, Timeline
from rollbook.workspace import materialize

# Matches runs of ASCII characters other than digits and lowercase letters.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FIXED_POINT_SCALE = 1000
_BATCH_BYTES = 4 << 20
# Capped because per-bucket counts are collected to the driver and the gains are broadcast.
_MAX_BUCKETS = 1 << 22


class _Ngrams(NamedTuple):
    """Dictionary-encoded n-grams of a single length, flattened across a batch of texts."""

    # ``buckets`` has one entry per distinct n-gram; ``indices`` maps each occurrence to its entry.
    buckets: np.ndarray
    indices: np.ndarray
    per_text: np.ndarray


@dataclass(frozen=True)
class NgramFeatures:
    """Space-joined n-grams of 1 to ``longest`` words, hashed to bucket ``crc32 % buckets``.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only ASCII is lowercased.
    """

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= _MAX_BUCKETS:
            raise ValueError(f"features need a word, and 1 to {_MAX_BUCKETS} buckets")

    def of(self, texts: pa.Array) -> Iterator[_Ngrams]:
        """Yield unigrams, then bigrams, and so on. Strings are built only for distinct n-grams."""
        split = pc.split_pattern_regex(
            pc.ascii_lower(texts).cast(pa.binary()), _WORD_SEPARATOR_PATTERN
        )
        tokens = pc.list_flatten(split)
        non_empty = pc.greater(pc.binary_length(tokens), 0)
        encoded = pc.dictionary_encode(tokens.filter(non_empty))
        word_ids = encoded.indices.to_numpy()
        text_ids = pc.list_parent_indices(split).filter(non_empty)
        sizes = np.bincount(text_ids.to_numpy(), minlength=len(texts))
        positions = np.arange(len(word_ids))
        ends = np.repeat(np.cumsum(sizes), sizes)
        ngram_strings = encoded.dictionary
        indices = word_ids
        yield _Ngrams(self._buckets(ngram_strings), indices, sizes)
        for shift in range(1, self.longest):
            # Encode each n-gram as a pair of its (n-1)-gram prefix and its last word.
            in_bounds = positions + shift < ends[positions]
            positions = positions[in_bounds]
            vocab_size = len(encoded.dictionary)
            pairs = (
                indices[in_bounds].astype(np.int64) * vocab_size
                + word_ids[positions + shift]
            )
            pairs = pc.dictionary_encode(pa.array(pairs))
            prefix_ids, last_word_ids = np.divmod(
                pairs.dictionary.to_numpy(), vocab_size
            )
            ngram_strings = pc.binary_join_element_wise(
                ngram_strings.take(prefix_ids),
                encoded.dictionary.take(last_word_ids),
                b" ",
            )
            indices = pairs.indices.to_numpy()
            yield _Ngrams(
                self._buckets(ngram_strings), indices, np.maximum(sizes - shift, 0)
            )

    def _buckets(self, ngram_strings: pa.Array) -> np.ndarray:
        checksums = map(zlib.crc32, ngram_strings.to_numpy(zero_copy_only=False))
        return np.fromiter(checksums, np.int64, len(ngram_strings)) % self.buckets


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket gains: the log ratios of smoothed target to corpus probabilities."""

    features: NgramFeatures
    gains: np.ndarray

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` for each row.

        The weight is the mean feature gain, rounded down, or 0 if the text is null or has no words.
        """
        shared = docs.sparkSession.sparkContext.broadcast(self)
        schema = "doc_id long, n_words long, n_features long, weight long"
        return map_batches(
            ensure_parallelism(select_id_and_text(docs)),
            partial(_compute_weights, shared),
            schema,
        )

    def to_bytes(self) -> bytes:
        return to_npz(features=astuple(self.features), gains=self.gains)

    @classmethod
    def from_bytes(cls, content: bytes) -> ImportanceModel:
        arrays = from_npz(content)
        return cls(NgramFeatures(*arrays["features"].tolist()), arrays["gains"])


def fit_importance(
    docs: DataFrame, target: DataFrame, features: NgramFeatures = NgramFeatures()
) -> ImportanceModel:
    """Fit a model from the feature counts of ``text`` in both tables, including duplicates.

    Uses add-one smoothing, so an empty table yields the uniform distribution.
    """
    corpus_counts, target_counts = (
        _smoothed_counts(df, features) for df in (docs, target)
    )
    corpus_total = sum(corpus_counts)
    target_total = sum(target_counts)
    ratios = (
        t * corpus_total / (c * target_total)
        for c, t in zip(corpus_counts, target_counts)
    )
    gains = [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
    return ImportanceModel(features, np.array(gains, np.int64))


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return the ``weigh`` columns plus a noisy ``score`` and, for sampled rows, a 1-based ``rank``.

    Samples the top ``percent`` percent (rounded down) of rows with an id and at least ``min_words``
    words, by descending score and then ascending id. The noise depends only on ``seed`` and id, so
    sampling is reproducible and duplicate rows get consecutive ranks. A null id gives a null score.
    Other columns are ignored, and empty input gives empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"cannot draw {percent} percent")
    score = col("score")
    scored = materialize(
        model.weigh(docs).withColumn("score", col("weight") + _gumbel_noise(seed))
    )
    is_eligible = (col("n_words") >= min_words) & score.isNotNull()
    # Safe to collect: gains and noise are fixed-point logs, giving under 200,000 distinct scores.
    histogram = sorted(
        scored.where(is_eligible).groupBy("score").count().collect(), reverse=True
    )
    cum_counts = list(accumulate(count for _, count in histogram))
    sample_size = int(percent * max(cum_counts, default=0) // 100)
    null_rank = lit(None).cast("long")
    if not sample_size:
        return scored.withColumn("rank", null_rank)

    # Sort only the rows at or above the cutoff score.
    meets_cutoff = is_eligible & (
        score
        >= next(row.score for row, n in zip(histogram, cum_counts) if n >= sample_size)
    )
    timeline = Timeline.overall(
        scored.where(meets_cutoff).withColumn("lag", -score), ["lag", "doc_id"]
    )
    ranked = timeline.with_running(place=RunningAggregate.sum(lit(1))).rows.select(
        *scored.columns, when(col("place") <= sample_size, col("place")).alias("rank")
    )
    return ranked.union(scored.where(~meets_cutoff).withColumn("rank", null_rank))


def sample_documents(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return the documents selected by ``resample``, with all their columns.

    The input is first deduplicated by id, keeping the row with the greatest text.
    """
    docs = deduplicate_by_key(docs)
    sampled = resample(docs, model, percent, min_words, seed).dropna(subset="rank")
    return docs.join(
        materialize(sampled.select("doc_id")), "doc_id", "left_semi"
    ).select(docs["*"])


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the first 32 bits of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-_FIXED_POINT_SCALE * log(-log(uniform)))


def _smoothed_counts(df: DataFrame, features: NgramFeatures) -> list[int]:
    texts = ensure_parallelism(df.select(col("text").cast("string")).dropna())
    partial_counts = map_batches(
        texts, partial(_count, features), "bucket long, found long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("found").alias("found")).toArrow()
    )
    counts = np.ones(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] += totals["found"].to_numpy()
    return counts.tolist()


def _count(features: NgramFeatures, batches: Batches) -> Batches:
    counts = np.zeros(features.buckets, np.int64)
    for batch in slice_text_batches(batches, _BATCH_BYTES):
        for ngrams in features.of(batch["text"]):
            np.add.at(counts, ngrams.buckets, np.bincount(ngrams.indices))
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "found": counts[nonzero_buckets]})


def _compute_weights(shared: Broadcast[ImportanceModel], batches: Batches) -> Batches:
    model = shared.value
    for batch in slice_text_batches(batches, _BATCH_BYTES):
        ngram_counts = []
        total_gain = np.zeros(len(batch), np.int64)
        for ngrams in model.features.of(batch["text"]):
            gains = model.gains.take(ngrams.buckets).take(ngrams.indices)
            non_empty = np.flatnonzero(ngrams.per_text)
            total_gain[non_empty] += np.add.reduceat(
                gains, sizes_to_offsets(ngrams.per_text)[non_empty]
            )
            ngram_counts.append(ngrams.per_text)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": ngram_counts[0],
                "n_features": sum(ngram_counts),
                "weight": total_gain // np.maximum(sum(ngram_counts), 1),
            }
        )
