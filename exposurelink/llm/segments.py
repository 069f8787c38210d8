"""Split texts into overlapping segments so that identical windows belong to segments with the same anchor.

A window's anchor, or minimizer, is the minimum hash of its fixed-length substrings (Schleimer et al.,
"Winnowing", SIGMOD 2003). It depends only on the window's bytes and rarely changes between consecutive windows.
A segment is a run of consecutive windows with the same anchor; every window belongs to exactly one segment.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exposurelink.llm.batches import (
    flatten_bytes,
    concat_ranges,
    split_batches,
    is_run_start,
)

# ``recurs`` is true if the anchor repeats within the segment, in which case the segment may hold duplicate windows.
SEGMENT_SCHEMA = "key binary, copies bigint, start int, windows int, anchor bigint, recurs boolean, digest binary"

# Number of windows hashed per chunk, sized to fit in the CPU cache.
_WINDOWS_PER_STEP = 1 << 15

# Fibonacci hashing constant: the odd number nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_segments(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Segment ``(key, copies, data)`` rows using ``length``-byte windows. Returns metadata only, not the bytes."""

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data"):
            data, offsets = flatten_bytes(batch["data"])
            if np.diff(offsets).max() >= length:
                yield _build_segment_batch(batch, data, offsets, length, anchor_length)

    return texts.select("key", "copies", "data").mapInArrow(
        segment_partition, SEGMENT_SCHEMA
    )


def _build_segment_batch(
    texts: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    anchor_length: int,
) -> pa.RecordBatch:
    run_starts, anchors, recurrences = _find_anchor_runs(data, length, anchor_length)
    starts = np.union1d(run_starts, offsets[offsets < len(data)])
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[row_indices + 1] - length + 1
    )

    # Periodic text can keep the same anchor indefinitely, so split long runs to bound the segment size.
    max_windows = 2 * length
    split_counts = np.maximum(-((starts - ends) // max_windows), 0)
    starts, row_indices = np.repeat(starts, split_counts) + max_windows * concat_ranges(
        0, split_counts
    ), np.repeat(row_indices, split_counts)
    ends = np.minimum(np.repeat(ends, split_counts), starts + max_windows)

    view = memoryview(data)
    digests = [
        sha256(view[start:end]).digest()[:16]
        for start, end in zip(starts.data, (ends + length - 1).data)
    ]
    return pa.record_batch(
        {
            "key": texts["key"].take(row_indices),
            "copies": texts["copies"].take(row_indices),
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "windows": (ends - starts).astype(np.int32),
            "anchor": anchors[np.searchsorted(run_starts, starts, "right") - 1].view(
                np.int64
            ),
            "recurs": np.searchsorted(recurrences, starts)
            < np.searchsorted(recurrences, ends - 1),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _find_anchor_runs(
    data: np.ndarray, length: int, anchor_length: int
) -> list[np.ndarray]:
    """Return run starts, their anchors, and positions where an anchor leaves the window but an equal one remains."""
    chunk_results = []
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
        hashes = _rolling_hashes(
            data[chunk_start : chunk_start + _WINDOWS_PER_STEP + length], anchor_length
        )
        min_hashes = hashes
        for shift in _doubling_shifts(1, length - anchor_length + 1):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        is_new_anchor = is_run_start(min_hashes)
        is_new_anchor[0] = chunk_start == 0
        recurs = (hashes[: len(min_hashes) - 1] == min_hashes[:-1]) & ~is_new_anchor[1:]
        chunk_results.append(
            (
                chunk_start + np.flatnonzero(is_new_anchor),
                min_hashes[is_new_anchor],
                chunk_start + np.flatnonzero(recurs),
            )
        )
    return [np.concatenate(column) for column in zip(*chunk_results)]


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of every substring of ``size`` bytes."""
    width = 8 if size >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
        np.uint64
    )
    for shift in _doubling_shifts(width, size):
        mixed = hashes[:-shift] * _HASH_MULTIPLIER
        mixed ^= mixed >> 29
        mixed += hashes[shift:]
        hashes = mixed
    return hashes * _HASH_MULTIPLIER


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from ``width`` to ``target_width``, at most doubling each step."""
    while width < target_width:
        shift = min(width, target_width - width)
        yield shift
        width += shift
