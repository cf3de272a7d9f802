"""SentencePiece encoding and decoding, with suffix-array matching for the encoder.

Each task concatenates the distinct words of a batch and builds a suffix array over them. A binary
search for each vocabulary piece finds all its occurrences at once. These form the edges of a
lattice, which are sorted by position and relaxed from left to right (Viterbi), vectorized across
words. The token ids match those of the SentencePiece library, and no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garrigue.functions.expressions import quoted
from garrigue.llm.batches import (
    to_list_array,
    split_by_bytes,
    split_by_size,
    to_code_points,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    use_small_batches,
)
from garrigue.llm.piece_model import SPACE_MARK, PieceModel

# Chunk sizes: bytes of text per suffix array, and token ids per decode batch.
_LATTICE_BYTES = 192 << 10
_DECODE_BATCH_IDS = 1 << 20
# Below this many edges per position, a Python loop relaxes them faster than vectorized code.
_SMALL_EDGE_COUNT = 32


def encode_pieces(
    df: DataFrame, model: PieceModel, text_column: str = "text", verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and, with ``verify``, whether they decode to the text (``round_trips``).

    All rows are kept and encoded without truncation. Null text yields null, and empty text yields
    an empty array. Control strings such as ``<s>`` are treated as ordinary text, and unknown
    characters fall back to byte pieces. Only text containing the space marker U+2581 fails to
    round-trip, because it decodes to a space. Ties between unigram paths go to the path with the
    longer last piece.
    """
    use_small_batches(df.sparkSession)
    # Safe to broadcast: the model's size is bounded by its fixed vocabulary.
    broadcast_codec = df.sparkSession.sparkContext.broadcast(Codec(model))

    @F.arrow_udf("token_ids array<int>, round_trips boolean")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = broadcast_codec.value
        for batch in batches:
            for chunk in split_by_bytes(batch):
                texts = batch[chunk].cast(pa.string())
                ids = codec.encode(texts)
                round_trips = (
                    pc.equal(codec.decode(ids), texts)
                    if verify
                    else pa.nulls(len(ids), "bool")
                )
                yield pa.StructArray.from_arrays(
                    [ids, round_trips], ["token_ids", "round_trips"]
                )

    output_columns = ["token_ids", "round_trips"] if verify else ["token_ids"]
    result = encode_udf(quoted(text_column))
    return df.withColumns({name: result[name] for name in output_columns})


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into a ``text`` column. A null array yields null.

    Control ids, null ids and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes decode to the
    replacement character.
    """
    use_small_batches(df.sparkSession)
    broadcast_codec = df.sparkSession.sparkContext.broadcast(Codec(model))

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return df.withColumn("text", decode_udf(quoted(ids_column)))


class Codec:
    """A batch encoder and decoder. Vocabulary characters are numbered from 1; all others are 0."""

    def __init__(self, model: PieceModel):
        self._model = model
        texts = sorted(model.pieces)
        self._ids = np.array([model.pieces[text] for text in texts], np.int32)
        self._lengths = np.array(list(map(len, texts)))
        self._alphabet, char_ids = np.unique(
            to_code_points(pa.array(texts)), return_inverse=True
        )
        self._spelt = np.zeros((len(texts), self._lengths.max()), np.int32)
        self._spelt[np.arange(self._lengths.max()) < self._lengths[:, None]] = (
            char_ids + 1
        )
        self._surfaces = pa.array([*model.surfaces, b""], pa.binary())
        self._stops_at_words = not any(" " in text.lstrip(" ") for text in texts)

    def encode(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = self._words(texts)
        dict_array = words.dictionary_encode()
        chunks = split_by_bytes(dict_array.dictionary, _LATTICE_BYTES)
        parts = [self._encode_words(dict_array.dictionary[chunk]) for chunk in chunks]
        ids = pa.concat_arrays(parts or [pa.array([], pa.list_(pa.int32()))]).take(
            dict_array.indices
        )
        offsets = ids.offsets.take(word_offsets)
        return pa.ListArray.from_arrays(offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.Array) -> pa.Array:
        texts = []
        for chunk in split_by_size(list_lengths(ids) + 1, _DECODE_BATCH_IDS):
            flat_ids = ids[chunk].flatten().fill_null(-1).to_numpy().astype(np.uint64)
            surfaces = self._surfaces.take(
                np.minimum(flat_ids, len(self._surfaces) - 1)
            )
            joined = pc.binary_join(
                to_list_array(lengths_to_offsets(list_lengths(ids[chunk])), surfaces),
                b"",
            )
            prefix = b" " if self._model.adds_space else b""
            texts += [
                data.removeprefix(prefix).decode(errors="replace")
                for data in joined.tolist()
            ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words with their leading spaces, and the index of each text's first word."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ")
        if self._model.adds_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        data = texts.buffers()[2]
        is_start = np.zeros(offsets[-1] + 1, bool)
        if self._stops_at_words:
            is_space = np.frombuffer(data, np.uint8, offsets[-1]) == ord(" ")
            is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data)
        return words, np.searchsorted(starts, offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        code_points = to_code_points(words)
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        start, end, piece = self._edges(
            code_points, np.repeat(offsets[1:], np.diff(offsets))
        )
        start, piece = self._best_path(start, end, piece, len(code_points))

        unknown = np.flatnonzero(piece < 0)
        n_tokens = np.ones(len(piece), np.int64)
        n_tokens[unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[start[unknown]], "right"
        )
        ids = np.repeat(piece, n_tokens)
        utf8 = code_points[start[unknown]].tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = self._model.byte_ids[np.frombuffer(utf8, np.uint8)]
        return to_list_array(
            lengths_to_offsets(n_tokens)[np.searchsorted(start, offsets)], ids
        )

    def _edges(
        self, code_points: np.ndarray, word_end: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of every match. Unknown characters get id -1."""
        is_present = (
            np.bincount(code_points, minlength=self._alphabet[-1] + 1)[self._alphabet]
            > 0
        )
        symbol_map = np.zeros(max(code_points.max(), self._alphabet[-1]) + 1, np.int32)
        symbol_map[self._alphabet[is_present]] = np.arange(is_present.sum()) + 1
        patterns = np.append(0, symbol_map[self._alphabet])[self._spelt]
        candidates = np.flatnonzero(np.count_nonzero(patterns, axis=1) == self._lengths)

        index = SuffixArray(symbol_map[code_points], word_end, depth=patterns.shape[1])
        first, count = index.find(patterns[candidates])
        start = index.positions[concat_ranges(first, count)]
        length, piece = (
            np.repeat(arr[candidates], count) for arr in (self._lengths, self._ids)
        )
        is_unknown = np.ones(len(code_points), bool)
        is_unknown[start[length == 1]] = False
        unknown = np.flatnonzero(is_unknown)
        return (
            np.append(start, unknown),
            np.append(start + length, unknown + 1),
            np.append(piece, np.full(len(unknown), -1, np.int32)),
        )

    def _best_path(
        self, start: np.ndarray, end: np.ndarray, piece: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and piece ids of the Viterbi path, from left to right.

        The lattice splits into independent segments at positions that no edge spans. All segments
        are relaxed together, with one step per offset of an edge's end within its segment.
        """
        span_deltas = np.bincount(start + 1, minlength=size + 1) - np.bincount(
            end, minlength=size + 1
        )
        is_cut = np.cumsum(span_deltas) == 0
        segment_start = np.maximum.accumulate(np.where(is_cut, np.arange(size + 1), 0))
        depth = end - segment_start[start]
        order = np.argsort(
            (depth * (size + 1) + end) * (self._spelt.shape[1] + 1) + start - end
        )
        start = start[order]
        end = end[order]
        piece = piece[order]
        depth = depth[order]
        # Position 0 is the shared start node of all segments, with score 0 and no previous piece.
        source = np.where(is_cut[start], 0, start)
        score = np.zeros(size + 1)
        last_piece = np.full(size + 1, -1, np.int32)

        step_offsets = np.append(find_run_starts(depth), len(depth))
        n_vectorized = (
            np.flatnonzero(np.diff(step_offsets) >= _SMALL_EDGE_COUNT).max(initial=-1)
            + 1
        )
        for step in map(slice, step_offsets[:n_vectorized], step_offsets[1:]):
            self._relax_together(
                source[step], end[step], piece[step], score, last_piece
            )
        remaining = slice(step_offsets[n_vectorized], None)
        self._relax_in_turn(
            source[remaining], end[remaining], piece[remaining], score, last_piece
        )

        piece_lengths = np.ones(len(self._surfaces), np.int64)
        piece_lengths[self._ids] = self._lengths
        on_path = is_cut.copy()
        positions = np.flatnonzero(is_cut)[1:]
        while len(positions):
            positions = positions - piece_lengths[last_piece[positions]]
            positions = positions[~is_cut[positions]]
            on_path[positions] = True
        boundaries = np.flatnonzero(on_path)
        return boundaries[:-1], last_piece[boundaries[1:]]

    def _relax_together(
        self, source, end, piece, score: np.ndarray, last_piece: np.ndarray
    ) -> None:
        candidate_scores = score[source] + self._model.weights(
            last_piece[source], piece
        )
        group_starts = find_run_starts(end)
        score[end[group_starts]] = np.maximum.reduceat(candidate_scores, group_starts)
        best_edges = np.flatnonzero(candidate_scores == score[end])
        best_edges = best_edges[find_run_starts(end[best_edges])]
        last_piece[end[best_edges]] = piece[best_edges]

    def _relax_in_turn(
        self, source, end, piece, score: np.ndarray, last_piece: np.ndarray
    ) -> None:
        weight_cache = {}
        score[end] = -np.inf
        for src, dst, piece_id in zip(*map(memoryview, (source, end, piece))):
            pair = int(last_piece[src]), piece_id
            if pair not in weight_cache:
                weight_cache[pair] = self._model.weights(*np.array(pair)[:, None])[0]
            if (candidate_score := score[src] + weight_cache[pair]) > score[dst]:
                score[dst], last_piece[dst] = candidate_score, piece_id


class SuffixArray:
    """A suffix array over 1-based symbols, sorted by the first ``depth`` symbols of each suffix.

    Patterns never exceed ``depth`` or cross a word boundary, so suffixes are truncated at both.
    Suffixes and patterns are stored as fixed-width byte strings for NumPy to sort and search.
    """

    def __init__(self, symbols: np.ndarray, word_end: np.ndarray, depth: int):
        self._symbol = np.min_scalar_type(symbols.max() + 1).newbyteorder(">")
        padded = np.append(symbols, np.zeros(depth, symbols.dtype)).astype(self._symbol)
        windows = np.lib.stride_tricks.sliding_window_view(padded, depth)[
            : len(symbols)
        ].copy()
        windows[np.arange(depth) >= (word_end - np.arange(len(symbols)))[:, None]] = 0
        suffixes = self._as_strings(windows)
        self.positions = np.argsort(suffixes)
        self._sorted = suffixes[self.positions]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each zero-padded pattern's start index in ``positions`` and its match count."""
        upper_bounds = np.where(patterns == 0, np.iinfo(self._symbol).max, patterns)
        first = np.searchsorted(self._sorted, self._as_strings(patterns), "left")
        return (
            first,
            np.searchsorted(self._sorted, self._as_strings(upper_bounds), "right")
            - first,
        )

    def _as_strings(self, rows: np.ndarray) -> np.ndarray:
        width = rows.shape[1] * self._symbol.itemsize
        return np.ascontiguousarray(rows, self._symbol).view(f"S{width}").ravel()
