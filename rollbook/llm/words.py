"""Zero-copy word splitting, so that each distinct word only needs to be processed once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` is ``values[bounds[i] : bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray


def split_texts(
    texts: pa.Array, find_word_starts: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Words:
    """Split texts into words so that every byte belongs to exactly one word.

    ``find_word_starts`` takes the UTF-8 bytes and a mask of the first byte of each text. It returns
    a mask of the bytes that start a word.
    """
    data, offsets = _to_buffers(texts)
    is_text_start = np.zeros(len(data), bool)
    is_text_start[offsets[offsets < len(data)]] = True
    word_starts = np.flatnonzero(find_word_starts(data, is_text_start) | is_text_start)
    words = _from_buffers(pa.string(), data, np.append(word_starts, len(data)))
    return Words(words, np.searchsorted(word_starts, offsets))


def concat_segments(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the ``values`` between each pair of adjacent bounds into one binary value."""
    data, offsets = _to_buffers(values)
    return _from_buffers(pa.binary(), data, offsets[bounds])


def binary_to_lists(values: pa.Array, dtype: str) -> pa.Array:
    """Decode binary values of packed ``dtype`` numbers into lists of integers."""
    data, offsets = _to_buffers(values)
    numbers = data.view(dtype)
    return pa.ListArray.from_arrays(
        offsets // numbers.itemsize, numbers.astype(np.int32)
    )


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    if not len(values) or not data:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int32)
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _from_buffers(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
