"""Toxicity classifier: logistic regression on character n-grams with naive Bayes scaling.

Each feature is ``log2(1 + count)`` of an n-gram, with no length normalization, so one insult has
the same weight in a long text as in a short one. It is scaled by the n-gram's log-count ratio
between toxic and clean texts (Wang and Manning, "Baselines and Bigrams", 2012). Every training
n-gram is a feature and can indicate either class. N-grams are extracted within words of any script,
ignoring case and punctuation.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from rollbook.llm.batches import Batches, map_batches, run_starts
from rollbook.llm.characters import BLANK, ngram_hashes, iter_char_chunks
from rollbook.llm.supervision import (
    examples,
    from_npz,
    logistic,
    probability,
    to_npz,
    limit_total_length,
)

_HASH_FILTER_BITS = 20
_SATURATION_LOGIT = 10.0
_BIAS_REGULARIZATION = 0.1
_EXAMPLES_PER_BLOCK = 256
# The solver's working set of features starts at this size and doubles as needed.
_INITIAL_WORKING_SET_SIZE = 512
_SWEEPS = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters.

    To bound memory, training uses at most ``examples_per_class`` labelled texts per class and stops
    sampling a class once its texts total ``characters_per_class``. Both classes are weighted
    equally. ``sparsity`` is the L1 penalty and ``shrinkage`` is the L2 penalty.
    """

    ngram_lengths: tuple[int, ...] = (2, 3, 4, 5, 6, 7)
    examples_per_class: int = 8_000
    characters_per_class: int = 5_000_000
    smoothing: float = 1.0
    sparsity: float = 2.0
    shrinkage: float = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Sorted 64-bit n-gram hashes. The position of a hash is its feature index."""

    lengths: tuple[int, ...]
    hashes: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        hash_filter = np.zeros(1 << _HASH_FILTER_BITS, bool)
        hash_filter[self.hashes >> (64 - _HASH_FILTER_BITS)] = True
        return hash_filter

    def find(
        self, texts: Sequence[str | None]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count vocabulary n-grams, returning sparse (text index, feature index, count) arrays."""
        pairs = [np.zeros(0, np.int64)]
        for text_indices, hashes, is_valid in _hash_ngrams(texts, self.lengths):
            passes_filter = self._sieve.take(
                (hashes >> (64 - _HASH_FILTER_BITS)).view(np.int64)
            )
            positions = np.flatnonzero(passes_filter & is_valid)
            features = np.searchsorted(self.hashes, hashes[positions], "right") - 1
            in_vocabulary = self.hashes[features] == hashes[positions]
            pairs.append(
                text_indices[positions][in_vocabulary].astype(np.int64) << 32
                | features[in_vocabulary]
            )
        unique_pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        return *np.divmod(unique_pairs, 1 << 32), counts


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the n-grams with non-zero weight, their weights and log-count ratios."""

    vocabulary: Vocabulary
    weights: np.ndarray
    ratios: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that each full text is toxic. Nulls are scored as empty text."""
        return probability(spark, self.log_odds, text)

    def log_odds(self, texts: Sequence[str | None]) -> np.ndarray:
        text_indices, features, counts = self.vocabulary.find(texts)
        terms = (
            self.weights[features] * self.ratios[features] * _log_scale_counts(counts)
        )
        return np.bincount(text_indices, terms, len(texts)) + self.bias

    def to_bytes(self) -> bytes:
        return to_npz(
            lengths=self.vocabulary.lengths,
            hashes=self.vocabulary.hashes,
            weights=self.weights,
            ratios=self.ratios,
            bias=self.bias,
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> ToxicityModel:
        arrays = from_npz(content)
        vocabulary = Vocabulary(tuple(arrays["lengths"].tolist()), arrays["hashes"])
        return cls(
            vocabulary, arrays["weights"], arrays["ratios"], arrays["bias"].item()
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``label`` of 0 or 1.

    A single task fits a bounded sample, in an order that is independent of partitioning. If either
    class has no examples, the model returns a constant score: near 1 if there are only toxic
    examples, and near 0 otherwise.
    """
    sample = examples(docs, labels, settings.examples_per_class)
    sample = limit_total_length(sample, settings.characters_per_class)
    sorted_sample = sample.repartition(1).sortWithinPartitions("draw")
    model_rows = map_batches(
        sorted_sample, partial(_fit, settings), "model binary"
    ).collect()
    return (
        ToxicityModel.from_bytes(model_rows[0].model)
        if model_rows
        else learn([], settings)
    )


def learn(
    labelled_texts: Iterable[tuple[str, int]], settings: ToxicitySettings
) -> ToxicityModel:
    """Train on (full text, label) pairs, which must all fit in one process's memory."""
    design = _DesignMatrix(
        _build_example(text, label, settings.ngram_lengths)
        for text, label in labelled_texts
    )
    if len(classes := set(design.labels.tolist())) < 2:
        empty_vocabulary = Vocabulary(settings.ngram_lengths, np.zeros(0, np.uint64))
        bias = _SATURATION_LOGIT if 1 in classes else -_SATURATION_LOGIT
        return ToxicityModel(empty_vocabulary, np.zeros(0), np.zeros(0), bias)

    class_counts = np.bincount(design.labels)
    # Use the same smoothing term for both classes, so an unseen n-gram has a log ratio of 0.
    clean_freq, toxic_freq = (
        design.sums(design.labels == label) / class_counts[label]
        + settings.smoothing / class_counts.max()
        for label in (0, 1)
    )
    ratios = np.log(toxic_freq / clean_freq)
    weights, bias = _L1LogisticRegression(design, ratios, settings).solve()
    is_nonzero = weights != 0
    vocabulary = Vocabulary(settings.ngram_lengths, design.hashes[is_nonzero])
    return ToxicityModel(vocabulary, weights[is_nonzero], ratios[is_nonzero], bias)


def _fit(settings: ToxicitySettings, batches: Batches) -> Batches:
    rows = (row for batch in batches for row in zip(batch["text"], batch["label"]))
    model = learn(((text.as_py(), label.as_py()) for text, label in rows), settings)
    yield pa.record_batch({"model": [model.to_bytes()]})


class _Example(NamedTuple):
    label: int
    hashes: np.ndarray
    counts: np.ndarray


class _Block(NamedTuple):
    """Concatenated sparse rows for a batch of examples. ``rows[i]`` has ``sizes[i]`` entries."""

    rows: np.ndarray
    sizes: np.ndarray
    features: np.ndarray
    counts: np.ndarray


def _build_example(text: str, label: int, lengths: tuple[int, ...]) -> _Example:
    valid_hashes = [
        hashes[is_valid] for _, hashes, is_valid in _hash_ngrams([text], lengths)
    ]
    return _Example(label, *np.unique(np.concatenate(valid_hashes), return_counts=True))


class _DesignMatrix:
    """Sparse example-by-feature matrix. ``hashes`` holds the n-gram hash of each feature."""

    def __init__(self, sample: Iterator[_Example]) -> None:
        labels, vocabularies, self.blocks = [], [], []
        while batch := list(islice(sample, _EXAMPLES_PER_BLOCK)):
            batch_labels, hashes, counts = zip(*batch)
            vocabulary, local_indices = np.unique(
                np.concatenate(hashes), return_inverse=True
            )
            rows = len(labels) + np.arange(len(batch))
            counts = np.concatenate(counts)
            downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
            sizes = np.array([len(example_hashes) for example_hashes in hashes])
            self.blocks.append(
                _Block(rows, sizes, local_indices.astype(np.int32), downcast_counts)
            )
            vocabularies.append(vocabulary)
            labels += batch_labels
        self.labels = np.array(labels, int)
        merged = np.concatenate([np.zeros(0, np.uint64), *vocabularies])
        merged.sort()
        self.hashes = merged[run_starts(merged)]
        for block, vocabulary in zip(self.blocks, vocabularies):
            block.features[:] = np.searchsorted(self.hashes, vocabulary)[block.features]

    def sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each feature's values, given one weight per example."""
        totals = np.zeros(len(self.hashes))
        for block in self.blocks:
            terms = np.repeat(row_weights[block.rows], block.sizes) * _log_scale_counts(
                block.counts
            )
            np.add.at(totals, block.features, terms)
        return totals

    def columns(
        self, feature_indices: np.ndarray
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Return the sparse column (row indices and values) of each requested feature."""
        is_selected = np.zeros(len(self.hashes), bool)
        is_selected[feature_indices] = True
        entries = [
            (
                block.features[positions],
                np.repeat(block.rows, block.sizes)[positions],
                block.counts[positions],
            )
            for block in self.blocks
            for positions in [np.flatnonzero(is_selected.take(block.features))]
        ]
        features, rows, counts = map(np.concatenate, zip(*entries))
        order = np.argsort(features, kind="stable")
        runs = np.split(order, np.flatnonzero(run_starts(features[order]))[1:])
        return {
            int(features[run[0]]): (rows[run], _log_scale_counts(counts[run]))
            for run in runs
        }


class _L1LogisticRegression:
    """Logistic regression solved by coordinate descent with damped Newton steps.

    The L1 penalty keeps most weights at zero, so only a working set is updated. Every few sweeps,
    all features are checked and those with the largest absolute gradient are added to the set.
    The solver stops when no feature outside the set has an absolute gradient above the penalty.
    """

    def __init__(
        self, design: _DesignMatrix, ratios: np.ndarray, settings: ToxicitySettings
    ) -> None:
        self.design = design
        self.ratios = ratios
        self.settings = settings
        class_counts = np.bincount(design.labels)
        self.balance = (class_counts.max() / class_counts)[design.labels]
        self.weights = np.zeros(len(ratios))
        self.bias = 0.0
        self.margins = np.zeros(len(design.labels))

    def solve(self) -> tuple[np.ndarray, float]:
        """Fit the model and return the feature weights and the bias."""
        working_set: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        while True:
            for _ in range(_SWEEPS):
                self._step_bias()
                for feature, (rows, values) in working_set.items():
                    self._step(feature, rows, values * self.ratios[feature])
            abs_gradient = np.abs(
                self.ratios * self.design.sums(self._derivatives(slice(None))[0])
            )
            abs_gradient[list(working_set)] = 0
            candidates = np.flatnonzero(abs_gradient > self.settings.sparsity)
            if not len(candidates):
                return self.weights, self.bias
            candidates = candidates[
                np.argsort(-abs_gradient[candidates], kind="stable")
            ]
            new_features = candidates[
                : max(len(working_set), _INITIAL_WORKING_SET_SIZE)
            ]
            columns = self.design.columns(new_features)
            working_set |= {
                feature: columns[feature] for feature in new_features.tolist()
            }

    def _derivatives(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        probs = logistic(self.margins[rows])
        sample_weights = self.balance[rows]
        return sample_weights * (
            self.design.labels[rows] - probs
        ), sample_weights * probs * (1 - probs)

    def _step_bias(self) -> None:
        gradient, hessian = map(np.sum, self._derivatives(slice(None)))
        step = min(
            max(
                (gradient - _BIAS_REGULARIZATION * self.bias)
                / (hessian + _BIAS_REGULARIZATION),
                -1,
            ),
            1,
        )
        self.bias += float(step)
        self.margins += step

    def _step(self, feature: int, rows: np.ndarray, values: np.ndarray) -> None:
        weight, (gradients, hessians) = self.weights[feature], self._derivatives(rows)
        hessian = values**2 @ hessians + self.settings.shrinkage
        numerator = (
            weight * hessian + values @ gradients - self.settings.shrinkage * weight
        )
        proposed_weight = (
            np.sign(numerator)
            * max(abs(numerator) - self.settings.sparsity, 0)
            / hessian
        )
        if proposed_weight != weight:
            max_step = 1 / abs(self.ratios[feature])
            self.weights[feature] = min(
                max(proposed_weight, weight - max_step), weight + max_step
            )
            self.margins[rows] += (self.weights[feature] - weight) * values


def _log_scale_counts(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts + 1.0)


def _hash_ngrams(
    texts: Sequence[str | None], lengths: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of text index, n-gram hash and validity, with one entry per position.

    An n-gram is valid if it lies within a single word and its surrounding spaces.
    """
    for chunk in iter_char_chunks([text and text.lower() for text in texts]):
        codes = _build_char_normalization_table().take(chunk.codes)
        blank_positions = np.append(np.flatnonzero(codes == BLANK), len(codes))
        distance_to_blank = np.repeat(
            blank_positions, np.diff(blank_positions, prepend=0)
        ) - np.arange(len(codes))
        max_lengths = np.minimum(chunk.room, distance_to_blank + 1)
        max_lengths[(codes == BLANK) & (distance_to_blank == 1)] = 0
        for hashes, is_valid in ngram_hashes(codes, max_lengths, lengths):
            yield chunk.owners, hashes, is_valid


@cache
def _build_char_normalization_table() -> np.ndarray:
    """Build a lookup table mapping all code points but letters, marks and numbers to ``BLANK``."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    is_word_char = (
        unicodedata.category(chr(code))[0] in "LMN" for code in range(len(codes))
    )
    return np.where(np.fromiter(is_word_char, bool, len(codes)), codes, BLANK)
