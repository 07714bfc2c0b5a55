"""Token ids by a ``tokenizers`` file, as little-endian bytes.

Most words of a corpus have been seen before, so each worker remembers the ids of a bounded number
of words and asks the tokenizer only about new ones. The ids are those of the whole text.
"""

from __future__ import annotations

import os
import string
from array import array
from dataclasses import dataclass, field
from functools import lru_cache
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from rollbook.errors import RollbookError
from rollbook.llm.batches import sizes_to_offsets
from rollbook.llm.words import concat_segments, split_texts

_REMEMBERED_BYTES = 32 << 20
_ENTRY_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_MAX_CHUNKS = 256
_WORDS_PER_LINE = 64
# Words like these can be written one after another without their tokens changing.
_PLAIN_WORD = r"^[ \n]\pL+[,.]?$"
_PROBE_TEXT = "It's  a probe,\n\nof words:12 cafés...   (and\tthe_rest).\n"


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_LETTER_MASK = _byte_mask(string.ascii_letters.encode())
_WHITESPACE_MASK = _byte_mask(b" \n")
_PUNCTUATION_MASK = _byte_mask(b'!"#$%&()*,.:;?')
# First bytes of characters that are never white space. C2 and E1 to E3 begin some that are.
_NON_WHITESPACE_MASK = _byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RollbookError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer's definition, which travels with the tasks, and the id that ends a document."""

    definition: str = field(repr=False)
    end_id: int
    dtype: str
    match_specials: bool

    @classmethod
    def load(cls, path: str, end: int | str, match_specials: bool = False) -> Tokenizer:
        """Read a ``tokenizers`` JSON file that splits words at white space and punctuation.

        ``end`` is the id or the token that ends a document. The names of special tokens are
        ordinary text in a document, unless ``match_specials`` is set.
        """
        definition = Path(path).read_text(encoding="utf-8")
        parsed = tokenizers.Tokenizer.from_str(definition)
        end_id = parsed.token_to_id(end) if isinstance(end, str) else end
        if end_id is None:
            raise RollbookError(f"{path} has no token {end!r}")
        dtype = "<u2" if max(parsed.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
        words = split_texts(pa.array([_PROBE_TEXT]), _word_starts).values.to_pylist()
        whole, *parts = (
            parsed.encode(each, add_special_tokens=False)
            for each in [_PROBE_TEXT, *words]
        )
        if whole.ids != [token for part in parts for token in part.ids]:
            raise RollbookError(f"{path} has tokens that reach across words")
        return cls(definition, end_id, dtype, match_specials)

    @property
    def width(self) -> int:
        """Bytes per id."""
        return np.dtype(self.dtype).itemsize

    def encode(self, texts: pa.Array) -> pa.Array:
        """For each text its ids and then the end id, as bytes. Null counts as empty."""
        words = split_texts(texts, _word_starts)
        coded = words.values.dictionary_encode()
        known = _get_token_cache(self).ids_of(coded.dictionary)
        ids = concat_segments(known.take(coded.indices), words.bounds)
        return pc.binary_join_element_wise(
            ids, np.array(self.end_id, self.dtype).tobytes(), b""
        )


def _word_starts(data: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A word begins at the last blank before it, and at punctuation that follows a letter."""
    starts = np.zeros(len(data), bool)
    starts[:-1] = (
        _WHITESPACE_MASK.take(data[:-1])
        & _NON_WHITESPACE_MASK.take(data[1:])
        & ~firsts[1:]
    )
    marks = np.flatnonzero(_PUNCTUATION_MASK.take(data[1:]))
    starts[marks + 1] = _LETTER_MASK[data[marks]]
    return starts


class _TokenCache:
    """The ids of the words that this process has met.

    When it is full it forgets the half that it met last, since those tend to be the rare ones.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._parsed = tokenizers.Tokenizer.from_str(tokenizer.definition)
        self._parsed.encode_special_tokens = not tokenizer.match_specials
        self._parsed.no_truncation()
        self._parsed.no_padding()
        self._dtype = tokenizer.dtype
        self._known = _ENTRY_SCHEMA.empty_table()

    def ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of some distinct words."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._known = self._known[: len(self._known) // 2]
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        places = pc.index_in(self._known["word"], words)
        found = self._known["ids"].filter(places.is_valid())
        is_new = np.ones(len(words), bool)
        is_new[places := places.drop_null().to_numpy()] = False
        new = np.flatnonzero(is_new)
        is_plain = np.asarray(pc.match_substring_regex(words.take(new), _PLAIN_WORD))
        new = np.concatenate([new[is_plain], new[~is_plain]])
        learned = self._encode(words.take(new), int(is_plain.sum()))
        self._known = pa.concat_tables([self._known, learned])
        order = np.empty(len(words), np.int64)
        order[np.concatenate([places, new])] = np.arange(len(words))
        return pa.concat_arrays([*found.chunks, *learned["ids"].chunks]).take(order)

    def _encode(self, words: pa.Array, plain: int) -> pa.Table:
        """A call costs as much as a word, so the first ``plain`` words go many to a line."""
        breaks = np.r_[0:plain:_WORDS_PER_LINE, plain : len(words) + 1]
        ids = array("q")
        ends = array("q")
        sizes = array("q")
        for line in concat_segments(words, breaks).cast(pa.string()).to_pylist():
            encoding = self._parsed.encode(line, add_special_tokens=False)
            ids.fromlist(encoding.ids)
            ends.extend(map(itemgetter(1), encoding.offsets))
            sizes.append(len(encoding))
        # A token belongs to the word in which it ends, and never to one of another line.
        starts = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        first, last = (np.repeat(starts[at], sizes) for at in (breaks[:-1], breaks[1:]))
        bounds = np.searchsorted(
            np.clip(first + ends, first + 1, last), starts, "right"
        )
        numbers = np.array(ids, self._dtype)
        packed = concat_segments(
            pa.array(numbers).view(pa.binary(numbers.itemsize)), bounds
        )
        return pa.table([words, packed], schema=_ENTRY_SCHEMA)


@lru_cache(maxsize=1)
def _get_token_cache(tokenizer: Tokenizer) -> _TokenCache:
    return _TokenCache(tokenizer)
