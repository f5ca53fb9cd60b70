"""Minimizers (Schleimer, Wilkerson and Aiken, SIGMOD 2003; Roberts et al., 2004).

A window's minimizer is its k-gram with the smallest hash. It depends only on the window's bytes, so
identical windows have the same minimizer at the same offset. Adjacent windows usually share a
minimizer, so a text has roughly thirty times fewer minimizers than windows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import flatten_to_bytes, find_run_starts

# Maximum number of candidate minimizer positions per window, so that a bitmask of positions fits in a bigint.
MAX_POSITIONS = 64

# Windows are hashed in chunks of this size, so the data fits in the CPU cache and offsets fit in ``_POSITION_BITS``.
WINDOWS_AT_ONCE = 24_000

_POSITION_BITS = 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Runs of consecutive windows that share a minimizer. Positions are byte offsets into the text of ``row``."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    minimizer_start: np.ndarray
    minimizer: np.ndarray


def count_minimizer_positions(window_size: int) -> int:
    """Return the number of possible minimizer offsets in a window. A minimizer always spans over a third of it."""
    return min(MAX_POSITIONS, (2 * window_size + 2) // 3)


def find_segments(texts: pa.Array, window_size: int) -> Segments:
    """Group the ``window_size``-byte windows of ``texts`` into segments, with each window in exactly one.

    Runs are also split at chunk boundaries, so only minimizer positions are independent of how texts are batched.
    """
    data, text_offsets = flatten_to_bytes(texts)
    # Windows starting between an even-indexed boundary and the next lie within one text; the rest cross into the next text.
    boundaries = np.column_stack(
        [
            text_offsets[:-1],
            np.maximum(text_offsets[1:] - window_size + 1, text_offsets[:-1]),
        ]
    ).ravel()
    segment_chunks = [np.empty((len(Segments._fields), 0), np.int64)]
    for chunk_start in range(0, len(data) - window_size + 1, WINDOWS_AT_ONCE):
        positions, hashes = _find_minimizers(
            data[chunk_start : chunk_start + WINDOWS_AT_ONCE + window_size - 1],
            window_size,
        )
        low, high = np.searchsorted(
            boundaries, [chunk_start, chunk_start + len(positions)]
        )
        starts = np.sort(
            np.concatenate(
                [find_run_starts(positions), boundaries[low:high] - chunk_start]
            )
        )
        starts = starts[find_run_starts(starts)]
        rows, crosses_boundary = np.divmod(
            np.searchsorted(boundaries, chunk_start + starts, "right") - 1, 2
        )
        shift = chunk_start - text_offsets[rows]
        minimizer_starts = positions[starts].astype(np.int64)
        columns = [
            rows,
            starts + shift,
            np.diff(starts, append=len(positions)),
            minimizer_starts + shift,
            hashes[minimizer_starts],
        ]
        segment_chunks.append(np.stack(columns)[:, crosses_boundary == 0])
    return Segments(*np.concatenate(segment_chunks, axis=1))


def _find_minimizers(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimizer position (leftmost on ties) and the k-gram hash at every position."""
    n_positions = count_minimizer_positions(window_size)
    hashes = (
        _rolling_reduce(
            data.astype(np.uint64), window_size - n_positions + 1, _combine_hashes
        )
        * _ODD_MULTIPLIER
    )
    packed_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    return _rolling_reduce(packed_keys, n_positions, np.minimum).astype(
        np.uint16
    ), hashes.view(np.int64)


def _rolling_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window of ``window_size`` values with ``combine``, in a logarithmic number of passes."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _ODD_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += right
    return mixed
