"""Arrow helpers for batch processing on executors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Bytes of text a task processes per batch. Working memory is about 15 times this size.
BATCH_BYTES = 6 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the user configured a size."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        # Leave headroom, because Spark only closes a batch after it exceeds the limit.
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES * 9 // 10)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``; oversized items get a slice each."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``limit`` bytes, to bound task memory usage."""
    yield from split_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)
    # Release memory explicitly: Arrow pools freed memory, and Spark keeps idle Python workers alive.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows in the sorted columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a numpy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_code_points(texts: pa.Array, separator: str = "") -> np.ndarray:
    """Join the texts with ``separator`` and return the Unicode code points."""
    joined = pc.binary_join(to_list_array([0, len(texts)], texts), separator)[0].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts as dictionary-encoded word sequences, so each distinct word is processed only once.

    The words of text ``i`` are the ``spellings`` at indices ``codes[offsets[i]:offsets[i + 1]]``.
    """

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on whitespace. Null texts produce no words."""
        lists = pc.utf8_split_whitespace(texts.cast(pa.string()).fill_null(""))
        encoded = lists.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(list_lengths(lists)),
        )
        return words.where(
            (pc.binary_length(words.spellings).to_numpy() > 0)[words.codes]
        )

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(self.n_texts), np.diff(self.offsets))

    def where(self, mask: np.ndarray) -> TokenizedTexts:
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return TokenizedTexts(
            self.spellings, self.codes[mask], self.offsets - dropped_before
        )

    def respelt(self, replacements: pa.Array) -> TokenizedTexts:
        """Replace each distinct word with the zero or more words in its ``replacements`` entry."""
        tokens = TokenizedTexts.split(replacements)
        mapped = to_list_array(tokens.offsets, tokens.codes).take(self.codes)
        return TokenizedTexts(
            tokens.spellings, flat(mapped), mapped.offsets.to_numpy()[self.offsets]
        )

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        return pc.binary_join(
            to_list_array(self.offsets, self.spellings.take(self.codes)), " "
        )
