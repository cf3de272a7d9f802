"""Load SentencePiece model files and compute lattice edge weights."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

# The default model file, and the environment variable that points to its directory.
DEFAULT_MODEL, FOLDER_VARIABLE = "piece_bpe_32k.model", "TOKENIZER_DIR"

# SentencePiece's space marker, and its enum values for piece types and model types.
SPACE_MARK = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model: the ids of matchable ``pieces``, and each id's bytes and score."""

    pieces: dict[str, int]
    surfaces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    adds_space: bool
    merges: BpeMerges | None

    def weights(self, previous: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Return the edge weight of each ``piece`` following ``previous``; -1 means no piece.

        A unigram model uses the piece's score. A BPE model assigns -inf to adjacent pairs that its
        merges cannot produce, which leaves exactly one valid path: the BPE encoding.
        """
        if self.merges is None:
            return np.where(piece < 0, self.scores.min() - 10.0, self.scores[piece])
        return np.where(self.merges.leave_apart(previous, piece), 0.0, -np.inf)


def load_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model from any Spark-readable path, or the default model if no path is given."""
    if path is None:
        with open(
            os.path.join(os.environ[FOLDER_VARIABLE], DEFAULT_MODEL), "rb"
        ) as file:
            return parse_model(file.read())
    return parse_model(
        bytes(spark.read.format("binaryFile").load(path).first().content)
    )


def parse_model(data: bytes) -> PieceModel:
    """Parse a lossless unigram or BPE model: one with byte fallback and no text normalization."""
    entries = [
        dict(_iter_protobuf_fields(value))
        for field, value in _iter_protobuf_fields(data)
        if field == 1
    ]
    specs = dict(_iter_protobuf_fields(data))
    trainer, normalizer = (
        dict(_iter_protobuf_fields(specs.get(field, b""))) for field in (2, 3)
    )
    names = [entry[1].decode() for entry in entries]
    piece_types = [entry.get(3, _NORMAL) for entry in entries]
    model_type = trainer.get(3, _UNIGRAM)
    space_is_suffix = trainer.get(24, 0)
    normalizes = normalizer.get(2) or normalizer.get(4, 1)
    if model_type not in (_UNIGRAM, _BPE) or normalizes or space_is_suffix:
        raise ValueError(
            "Only unigram and BPE models that leave the text as it is are supported."
        )
    if piece_types.count(_BYTE) != 256 or set(piece_types) - {
        _NORMAL,
        _UNKNOWN,
        _CONTROL,
        _BYTE,
    }:
        raise ValueError(
            "The model must have byte fallback, and no user-defined or unused pieces."
        )

    surfaces = [
        _surface_bytes(name, piece_type) for name, piece_type in zip(names, piece_types)
    ]
    pieces = {
        surfaces[i].decode(): i
        for i, piece_type in enumerate(piece_types)
        if piece_type == _NORMAL
    }
    scores = np.array(
        [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
    )
    byte_ids = np.array(
        [names.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    merges = BpeMerges(pieces, scores) if model_type == _BPE else None
    return PieceModel(
        pieces, surfaces, scores, byte_ids, bool(normalizer.get(3, 1)), merges
    )


def _surface_bytes(name: str, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes.fromhex(name[3:5])
    return (
        {_UNKNOWN: " ⁇ ", _CONTROL: ""}
        .get(piece_type, name.replace(SPACE_MARK, " "))
        .encode()
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the ``(field_number, value)`` pairs of a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]


class BpeMerges:
    """The sequence of BPE merges that builds each piece from its characters.

    A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the
    encoding of its own text. A pair is checked by replaying both pieces' merges in rank order and
    testing whether a merge across their boundary would apply first.
    """

    def __init__(self, pieces: dict[str, int], scores: np.ndarray):
        rank_by_id = np.unique(-scores, return_inverse=True)[1].tolist()
        rank_by_text = {text: rank_by_id[piece] for text, piece in pieces.items()}
        # The last row is for the sentinel piece -1, which takes part in no merges.
        self._size = len(scores) + 1
        shape = self._size, max(map(len, pieces), default=1)
        self._next_rank = np.full(shape, _NO_MERGE_RANK, np.int32)
        self._first, self._last = np.full((2, *shape), self._size - 1, np.int32)
        self._reachable = np.ones(self._size, bool)
        merge_ranks = {self._size**2: _NO_MERGE_RANK}
        for text, piece in pieces.items():
            self._record_merges(text, pieces, rank_by_text)
            for split in range(1, len(text)):
                if text[:split] in pieces and text[split:] in pieces:
                    merge_ranks[
                        pieces[text[:split]] * self._size + pieces[text[split:]]
                    ] = rank_by_id[piece]
        self._join_keys, self._join_ranks = np.array(
            sorted(merge_ranks.items())
        ).T.copy()

    def _record_merges(
        self, text: str, pieces: dict[str, int], ranks: dict[str, int]
    ) -> None:
        piece, parts = pieces[text], list(text)
        for step in range(len(text)):
            self._first[piece, step], self._last[piece, step] = (
                pieces[parts[0]],
                pieces[parts[-1]],
            )
            pair_ranks = [
                ranks.get(left + right, _NO_MERGE_RANK)
                for left, right in zip(parts, parts[1:])
            ]
            if (best_rank := min(pair_ranks, default=_NO_MERGE_RANK)) == _NO_MERGE_RANK:
                break
            self._next_rank[piece, step] = best_rank
            i = pair_ranks.index(best_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        self._reachable[piece] = len(parts) == 1

    def leave_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's concatenated text encodes to the same two pieces."""
        keys = left.astype(np.int64) % self._size * self._size + right % self._size
        keys, inverse = np.unique(keys, return_inverse=True)
        left, right = np.divmod(keys, self._size)
        is_valid = self._reachable[left] & self._reachable[right]
        pending = np.flatnonzero(is_valid)
        left_step, right_step = np.zeros((2, len(pending)), np.int64)
        while len(pending):
            left_state = (left[pending], left_step)
            right_state = (right[pending], right_step)
            left_rank = self._next_rank[left_state]
            right_rank = self._next_rank[right_state]
            boundary_rank = self._join_rank(
                self._last[left_state], self._first[right_state]
            )
            # On a rank tie, the leftmost merge is applied first.
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[pending[is_merged]] = False
            active = ~is_merged & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            left_step += left_rank <= right_rank
            right_step += left_rank > right_rank
            pending = pending[active]
            left_step = left_step[active]
            right_step = right_step[active]
        return is_valid[inverse]

    def _join_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self._size + right
        indices = np.searchsorted(self._join_keys, keys)
        return np.where(
            self._join_keys[indices] == keys, self._join_ranks[indices], _NO_MERGE_RANK
        )
