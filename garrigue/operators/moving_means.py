"""Centred moving averages over sorted series, streamed through one task as Arrow batches.

A SQL window sums its entire frame again for every row, which is slow for a one-year window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa

# Boolean column that marks the first row of each series.
SERIES_START_COLUMN = "_starts_series"


def with_centred_means(
    columns: Sequence[str], widths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append moving averages by column, then width, buffering only one batch plus one window."""
    max_half_width = max(widths) // 2
    buffer, n_emitted = None, 0
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        n_ready = len(buffer) - max_half_width
        if n_ready > n_emitted:
            yield _with_moving_means(buffer, columns, widths)[n_emitted:n_ready]
            n_emitted = min(n_ready, max_half_width)
            buffer = buffer[n_ready - n_emitted :]
    if buffer is not None and len(buffer) > n_emitted:
        yield _with_moving_means(buffer, columns, widths)[n_emitted:]


def _with_moving_means(
    batch: pa.RecordBatch, columns: Sequence[str], widths: Sequence[int]
) -> pa.RecordBatch:
    series_ids = np.cumsum(batch[SERIES_START_COLUMN].to_numpy(zero_copy_only=False))
    first = np.searchsorted(series_ids, series_ids)
    last = np.searchsorted(series_ids, series_ids, "right") - 1
    n_preceding = np.arange(len(batch)) - first
    n_following = last - np.arange(len(batch))
    # Nulls become NaN, which propagates through the sums.
    values = np.array(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns], float
    )
    block_size = max(2 * math.isqrt(max(widths) // 2), 1)

    def add_shifted(sums: np.ndarray, terms: np.ndarray, offset: int) -> None:
        """Add the term ``offset`` rows ahead to each sum in place, within series boundaries."""
        if offset < 0:
            dst = slice(-offset, None)
            src = slice(offset)
            in_series = n_preceding >= -offset
        else:
            dst = slice(-offset or None)
            src = slice(offset, None)
            in_series = n_following >= offset
        np.add(sums[:, dst], terms[:, src], out=sums[:, dst], where=in_series[dst])

    def sum_window(before: int, after: int) -> np.ndarray:
        sums = np.zeros_like(values)
        for offset in range(-before, after + 1):
            add_shifted(sums, values, offset)
        return sums

    means = {}
    with np.errstate(all="ignore"):
        trailing_sums = sum_window(block_size - 1, 0)
        leading_sums = sum_window(0, block_size - 1)
        for width in widths:
            half_width = width // 2
            sums = sum_window(half_width % block_size, half_width % block_size)
            for distance in range(
                half_width % block_size + 1, half_width + 1, block_size
            ):
                add_shifted(sums, trailing_sums, -distance)
                add_shifted(sums, leading_sums, distance)
            sums += np.where(
                n_preceding < half_width,
                (half_width - n_preceding) * values[:, first],
                0,
            )
            sums += np.where(
                n_following < half_width,
                (half_width - n_following) * values[:, last],
                0,
            )
            means[width] = _round_means(sums / width)
    for (column_idx, name), width in product(enumerate(columns), widths):
        column = pa.array(means[width][column_idx], from_pandas=True)
        batch = batch.append_column(f"_{name}_{width}", column)
    return batch


def _round_means(means: np.ndarray) -> np.ndarray:
    # The inner rounding removes floating-point summation error so that ties round consistently.
    return np.where(
        np.abs(means) < 1e15, np.rint(np.rint(means * 1e10) / 1e8) / 100, means
    )
