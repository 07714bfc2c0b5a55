"""A fastText-style quality classifier using supervised subword embeddings.

Each word, word bigram and character n-gram is hashed to a learned embedding. A document is
represented by the mean of its embeddings, which a softmax layer maps to low- and high-quality
probabilities (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from rollbook.llm.batches import Batches, map_batches, mixed, run_starts
from rollbook.llm.characters import BLANK, CharChunk, ngram_hashes, iter_char_chunks
from rollbook.llm.supervision import examples, from_npz, probability, to_npz


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters.

    To bound memory, training uses at most ``examples_per_class`` labelled texts per class and stops
    adding examples once their distinct feature counts sum to ``max_features``. It runs for
    ``epochs`` passes, or more if needed to reach ``min_steps`` updates.
    """

    ngram_lengths: tuple[int, ...] = (2, 3, 4)
    bucket_bits: int = 18
    dimensions: int = 8
    examples_per_class: int = 2_500
    max_features: int = 16_000_000
    epochs: int = 4
    min_steps: int = 6_000
    vector_rate: float = 0.7
    output_rate: float = 0.07
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket and a softmax layer for low (0) and high (1) quality."""

    settings: QualitySettings
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that each full text is high quality, treating null as empty.

        Averaging commutes with the output layer, so executors only need one weight per bucket.
        """
        bucket_weights = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        intercept = float(self.bias[1] - self.bias[0])
        return probability(
            spark, partial(_log_odds, self.settings, bucket_weights, intercept), text
        )

    def to_bytes(self) -> bytes:
        settings = json.dumps(asdict(self.settings))
        return to_npz(
            settings=settings, vectors=self.vectors, output=self.output, bias=self.bias
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> QualityModel:
        arrays = from_npz(content)
        settings = json.loads(arrays["settings"].item())
        settings["ngram_lengths"] = tuple(settings["ngram_lengths"])
        return cls(
            QualitySettings(**settings),
            arrays["vectors"],
            arrays["output"],
            arrays["bias"],
        )


class _Example(NamedTuple):
    buckets: np.ndarray
    shares: np.ndarray
    label: int


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``label`` of 0 or 1.

    A single task trains on a bounded sample, in an order independent of partitioning. If either
    class has no examples, the model returns a constant score: near 0 if all examples are low
    quality, and near 1 otherwise.
    """
    sample_df = examples(docs, labels, settings.examples_per_class)
    sorted_df = sample_df.repartition(1).sortWithinPartitions("draw")
    model_rows = map_batches(
        sorted_df, partial(_fit_batches, settings), "model binary"
    ).collect()
    return (
        QualityModel.from_bytes(model_rows[0].model)
        if model_rows
        else _train_sgd([], settings)
    )


def _fit_batches(settings: QualitySettings, batches: Batches) -> Batches:
    train_examples, num_features = [], 0
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            if num_features < settings.max_features:
                train_examples.append(_build_example(text.as_py(), label, settings))
                num_features += len(train_examples[-1].buckets)
    yield pa.record_batch({"model": [_train_sgd(train_examples, settings).to_bytes()]})


def _build_example(text: str, label: int, settings: QualitySettings) -> _Example:
    """Build a training example, counting features incrementally to bound memory on long texts."""
    bucket_counts = np.zeros(1 << settings.bucket_bits, np.int64)
    for _, feature_buckets in _extract_features([text], settings):
        np.add.at(bucket_counts, feature_buckets, 1)
    buckets = np.flatnonzero(bucket_counts > 0).astype(np.int32)
    counts = bucket_counts[buckets]
    return _Example(buckets, (counts / counts.sum()).astype(np.float32), label)


def _train_sgd(
    train_examples: Sequence[_Example], settings: QualitySettings
) -> QualityModel:
    """Minimize cross-entropy with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    vectors = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.normal(0, settings.dimensions**-0.5, (settings.dimensions, 2))
    output = output.astype(np.float32)
    bias = np.zeros(2, np.float32)
    classes = {example.label for example in train_examples}
    if len(classes) < 2:
        bias[min(classes, default=1)] = 10
        return QualityModel(settings, vectors, output, bias)

    epochs = max(settings.epochs, math.ceil(settings.min_steps / len(train_examples)))
    order = np.concatenate(
        [rng.permutation(len(train_examples)) for _ in range(epochs)]
    )
    for step, index in enumerate(order):
        buckets, frequencies, label = train_examples[index]
        decay = 1 - step / len(order)
        feature_vectors = vectors.take(buckets, axis=0)
        doc_vector = frequencies @ feature_vectors
        logits = doc_vector @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        # Scale the rate so the update to the mean embedding is independent of the feature count.
        learning_rate = decay * settings.vector_rate / (frequencies @ frequencies)
        vectors[buckets] = feature_vectors - np.outer(
            learning_rate * frequencies, output @ error
        )
        output -= decay * settings.output_rate * np.outer(doc_vector, error)
        bias -= decay * settings.output_rate * error
    return QualityModel(settings, vectors, output, bias)


def _log_odds(
    settings: QualitySettings,
    pulls: np.ndarray,
    lean: float,
    texts: Sequence[str | None],
) -> np.ndarray:
    totals = np.zeros(len(texts))
    counts = np.zeros(len(texts))
    for text_indices, buckets in _extract_features(texts, settings):
        starts = np.flatnonzero(run_starts(text_indices))
        totals[text_indices[starts]] += np.add.reduceat(
            pulls.take(buckets), starts, dtype=np.float64
        )
        counts[text_indices[starts]] += np.diff(starts, append=len(text_indices))
    return totals / counts + lean


def _extract_features(
    texts: Sequence[str | None], settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of text indices and hash buckets, with one entry per feature occurrence."""
    shift = 64 - settings.bucket_bits
    # Give every text one constant feature, so the mean never divides by zero.
    yield np.arange(len(texts)), np.ones(len(texts), np.int64)
    for chunk in iter_char_chunks(texts):
        for hashes, valid in ngram_hashes(
            chunk.codes, chunk.room, settings.ngram_lengths
        ):
            yield chunk.owners[valid], (hashes[valid] >> shift).view(np.int64)
        text_indices, word_hashes = _hash_words(chunk)
        yield text_indices, (word_hashes >> shift).view(np.int64)
        # Bigrams use the hash difference, so all repeated-word pairs, seen or not, share a vector.
        same_text = text_indices[1:] == text_indices[:-1]
        yield text_indices[1:][same_text], (
            np.diff(word_hashes)[same_text] >> shift
        ).view(np.int64)


def _hash_words(chunk: CharChunk) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each word, splitting on spaces and control characters."""
    char_indices = np.flatnonzero(chunk.codes > BLANK)
    starts = np.flatnonzero(np.diff(char_indices, prepend=-2) > 1)
    offsets_in_word = char_indices - np.repeat(
        char_indices[starts], np.diff(starts, append=len(char_indices))
    )
    char_hashes = mixed(
        (offsets_in_word << 32 | chunk.codes[char_indices]).view(np.uint64)
    )
    return chunk.owners[char_indices[starts]], mixed(
        np.add.reduceat(char_hashes, starts)
    )
