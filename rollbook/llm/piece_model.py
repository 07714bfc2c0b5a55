"""Load a SentencePiece model file into lookup tables for encoding and decoding."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from rollbook.errors import RollbookError
from rollbook.llm.batches import sizes_to_offsets
from rollbook.llm.words import Words, concat_segments, split_texts

# Maximum bytes per lattice. Longer words are split at piece boundaries on their lowest-cost path.
MAX_WORD_LENGTH = 256
# Both halves of a merge key hold a position in their low bits. Adding this advances both by one.
POSITION_STRIDE = (1 << 31) + 1

# SentencePiece's whitespace marker. Pieces and words in this module use a literal space instead.
_SPACE = "▁"
_PIECE_TYPE = ModelProto.SentencePiece


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A unigram or BPE model, serialized with each task so executors do not need the file."""

    serialized: bytes = field(repr=False)
    is_bpe: bool
    unknown_id: int
    # Token id of byte 0 when byte fallback is enabled; the other byte ids follow consecutively.
    first_byte_id: int | None
    leading_space: bool
    # Decoded bytes for each token id.
    surfaces: pa.Array = field(repr=False)
    # True for each adjacent byte pair that cannot occur within a single piece or character.
    separable: np.ndarray = field(repr=False)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        serialized = Path(path).read_bytes()
        model = ModelProto.FromString(serialized)
        trainer = model.trainer_spec
        piece_types = [entry.type for entry in model.pieces]
        if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise RollbookError(f"{path} is neither a unigram nor a BPE model")
        if trainer.treat_whitespace_as_suffix or {
            _PIECE_TYPE.USER_DEFINED,
            _PIECE_TYPE.UNUSED,
        } & set(piece_types):
            raise RollbookError(
                f"{path} has trailing spaces, or user-defined or unused pieces"
            )
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for pair in {
            pair
            for piece in _build_vocabulary(model)
            for pair in pairwise(piece.encode())
        }:
            separable[pair] = False
        return cls(
            serialized,
            trainer.model_type == TrainerSpec.BPE,
            piece_types.index(_PIECE_TYPE.UNKNOWN),
            piece_types.index(_PIECE_TYPE.BYTE) if trainer.byte_fallback else None,
            model.normalizer_spec.add_dummy_prefix,
            pa.array(
                [_surface_bytes(entry, trainer) for entry in model.pieces], pa.binary()
            ),
            separable,
        )

    def piece_table(self) -> pa.Table:
        """Return each ``piece`` with its ``id`` and the ``cost`` it adds to a lattice path.

        For unigram models, the cost is the negated score. For BPE models, it is the list of merges
        that build the piece, each keyed by rank and then position. A path's cost is the sorted list
        of all its merges. The lexicographically smallest list matches greedy BPE, which always
        applies the earliest available merge.
        """
        vocab = _build_vocabulary(ModelProto.FromString(self.serialized))
        costs = {piece: -score for piece, (_, score) in vocab.items()}
        if self.is_bpe:
            rank_by_cost = {
                cost: rank for rank, cost in enumerate(sorted(set(costs.values())))
            }
            ranks = {piece: rank_by_cost[cost] for piece, cost in costs.items()}
            costs = {piece: _find_merges(piece, ranks) for piece in vocab}
        columns = {
            "piece": list(vocab),
            "id": pa.array([token_id for token_id, _ in vocab.values()], pa.int32()),
            "cost": pa.array(
                costs.values(), pa.list_(pa.int64()) if self.is_bpe else pa.float64()
            ),
        }
        return pa.table(columns).drop_null()

    def words(self, texts: pa.Array) -> Words:
        """Apply the model's normalizer and split texts at boundaries that no piece can span."""
        normalize = _load_processor(self.serialized).normalize
        normalized = [
            normalize(text or "").replace(_SPACE, " ") for text in texts.to_pylist()
        ]
        return split_texts(pa.array(normalized, pa.string()), self._word_starts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, preserving nulls. Out-of-range ids decode as unknown."""
        flat_ids = ids.flatten().fill_null(self.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids >= len(self.surfaces)), self.unknown_id, flat_ids
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        raw_texts = concat_segments(self.surfaces.take(flat_ids), offsets).to_pylist()
        dummy_prefix = " " * self.leading_space
        texts = [
            raw.decode(errors="replace").removeprefix(dummy_prefix) for raw in raw_texts
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _word_starts(self, data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        is_word_start = is_text_start.copy()
        is_word_start[1:] |= self.separable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        offsets = np.append(np.flatnonzero(is_word_start), len(data))
        for word_index in np.flatnonzero(np.diff(offsets) > MAX_WORD_LENGTH):
            start, stop = offsets[word_index : word_index + 2]
            is_word_start[
                start + self._safe_cuts(data[start:stop].tobytes().decode())
            ] = True
        return is_word_start

    def _safe_cuts(self, word: str) -> np.ndarray:
        """Return byte offsets, at most ``MAX_WORD_LENGTH`` apart, where splitting changes no ids.

        In a run such as "aaa..." the offsets depend on the whole run, so piece boundaries come from
        SentencePiece itself. Between two boundaries, the substring's lowest-cost path matches that
        of the full word.
        """
        processor = _load_verbatim_processor(self.serialized)
        split_offsets = [0]
        offset = 0
        for token_id, piece in zip(
            processor.encode(word), processor.encode(word, out_type=str)
        ):
            if token_id == self.unknown_id:
                sizes = [
                    len(character.encode()) for character in piece.replace(_SPACE, " ")
                ]
            else:
                sizes = [len(self.surfaces[token_id].as_py())]
            for size in sizes:
                if offset + size - split_offsets[-1] > MAX_WORD_LENGTH:
                    split_offsets.append(offset)
                offset += size
        return np.array(split_offsets)


def _build_vocabulary(model: ModelProto) -> dict[str, tuple[int, float]]:
    """Map each piece of type ``NORMAL`` to its token id and score."""
    return {
        entry.piece.replace(_SPACE, " "): (token_id, entry.score)
        for token_id, entry in enumerate(model.pieces)
        if entry.type == _PIECE_TYPE.NORMAL
    }


def _surface_bytes(entry: ModelProto.SentencePiece, trainer: TrainerSpec) -> bytes:
    if entry.type == _PIECE_TYPE.BYTE:
        return bytes([int(entry.piece.strip("<>"), 16)])
    special_surfaces = {
        _PIECE_TYPE.CONTROL: "",
        _PIECE_TYPE.UNKNOWN: trainer.unk_surface,
    }
    return special_surfaces.get(entry.type, entry.piece.replace(_SPACE, " ")).encode()


def _find_merges(piece: str, ranks: Mapping[str, int]) -> list[int] | None:
    """Return the keys of the BPE merges that build ``piece``, or None if it is unreachable."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    max_key = 0
    while len(boundaries) > 2:
        spans = zip(boundaries, boundaries[1:], boundaries[2:])
        candidates = [
            (ranks[piece[a:c]], a, b) for a, b, c in spans if piece[a:c] in ranks
        ]
        if not candidates:
            return None
        rank, start, boundary = min(candidates)
        boundaries.remove(boundary)
        # A merge that depends on a later-ranked one runs right after it, so sort by max_key first.
        key = rank * MAX_WORD_LENGTH + start
        max_key = max(max_key, key)
        merges.append(max_key << 31 | key)
    return merges


@lru_cache(maxsize=1)
def _load_processor(serialized: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=serialized)


@lru_cache(maxsize=1)
def _load_verbatim_processor(serialized: bytes) -> SentencePieceProcessor:
    """Load the model with normalization disabled, for text that is already normalized."""
    model = ModelProto.FromString(serialized)
    model.normalizer_spec.CopyFrom(
        NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False
        )
    )
    return SentencePieceProcessor(model_proto=model.SerializeToString())
