"""Convert texts to code point arrays and hash their character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from rollbook.llm.batches import slice_by_size

BLANK = ord(" ")
MAX_NGRAM_LENGTH = 16

# Arrays of this many characters fit in the CPU cache.
_CHUNK_CHARS = 1 << 16
# An odd multiplier with evenly mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CharChunk(NamedTuple):
    """Concatenated texts or segments of a long text. Each array has one entry per character."""

    codes: np.ndarray
    # Index of the text that the character belongs to.
    owners: np.ndarray
    # Number of characters remaining in the text or segment, including this one.
    room: np.ndarray


def iter_char_chunks(texts: Sequence[str | None]) -> Iterator[CharChunk]:
    """Yield chunks of code points, padding each text with a space on both sides.

    Nulls are treated as empty. Long texts are split into segments that overlap by the maximum
    n-gram length, so no n-gram is lost and the arrays stay small. Split points depend only on the
    text itself.
    """
    segments, text_indices = [], []
    for text_index, text in enumerate(texts):
        padded = f" {text or ''} "
        for start in range(
            0, max(len(padded) - MAX_NGRAM_LENGTH, 1), _CHUNK_CHARS - MAX_NGRAM_LENGTH
        ):
            segments.append(padded[start : start + _CHUNK_CHARS])
            text_indices.append(text_index)
    sizes = np.array([len(segment) for segment in segments], np.int32)
    segment_to_text = np.array(text_indices, np.int32)
    for chunk_slice in slice_by_size(sizes, _CHUNK_CHARS):
        code_points = np.frombuffer(
            "".join(segments[chunk_slice]).encode("utf-32-le"), "<u4"
        )
        end_offsets = np.repeat(
            np.cumsum(sizes[chunk_slice], dtype=np.int32), sizes[chunk_slice]
        )
        remaining = end_offsets - np.arange(len(code_points), dtype=np.int32)
        yield CharChunk(
            code_points,
            np.repeat(segment_to_text[chunk_slice], sizes[chunk_slice]),
            remaining,
        )


def ngram_hashes(
    code_points: np.ndarray, remaining: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the 64-bit n-gram hash at every position and a validity mask.

    An n-gram is valid if it fits in the ``remaining`` characters. The high bits of each hash are
    the well-mixed ones.
    """
    if not 1 <= min(lengths) <= max(lengths) <= MAX_NGRAM_LENGTH:
        raise ValueError(
            f"n-grams have 1 to {MAX_NGRAM_LENGTH} characters, not {lengths}"
        )
    padded = np.concatenate(
        [code_points + np.uint64(1), np.zeros(max(lengths), np.uint64)]
    )
    hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, max(lengths) + 1):
        hashes = (
            hashes + padded[length - 1 : length - 1 + len(code_points)]
        ) * _HASH_MULTIPLIER
        if length in lengths:
            yield hashes, remaining >= length
