"""Vectorized text processing within a task, using flat NumPy arrays of bytes and words."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from exposurelink.llm.corpus import text_or_empty

# Approximate amount of text a task processes at a time. A longer text is still processed whole.
SLICE_BYTES = 4 << 20

SPACE = ord(" ")


def build_translation_table(separators: str, lower: bool) -> bytes:
    """Build a byte translation table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    letters = string.ascii_lowercase if lower else string.ascii_uppercase
    return bytes.maketrans(
        (separators + string.ascii_uppercase).encode(),
        (" " * len(separators) + letters).encode(),
    )


AS_WRITTEN = build_translation_table(string.whitespace, lower=False)
LOWER_CASED = build_translation_table(string.whitespace, lower=True)


def with_text_columns(
    rows: DataFrame, columns: str, compute: Callable[..., tuple], *inputs: Column
) -> DataFrame:
    """Add ``columns`` (a DDL schema) by applying ``compute`` to slices of the texts, in one pass without a shuffle.

    ``inputs`` overrides the default ``text`` argument; the byte size of the first input determines the slices.
    """
    schema = StructType.fromDDL(columns)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_columns(*arrays: pa.Array) -> pa.Array:
        results = (
            compute(*(array[row_slice] for array in arrays))
            for row_slice in iter_text_slices(arrays[0])
        )
        typed_results = (
            [pa.array(values, field.type) for values, field in zip(result, fields)]
            for result in results
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(result, fields=fields)
                for result in typed_results
            ]
        )

    # Wrap the UDF in a generator (inline) so downstream filters cannot make Spark evaluate it twice.
    return rows.drop(*schema.names).select(
        "*", F.inline(F.array(compute_columns(*inputs or [text_or_empty()])))
    )


def iter_text_slices(texts: pa.Array, size: int | None = None) -> Iterator[slice]:
    """Iterate over consecutive slices of the texts, each about ``size`` bytes (default: ``SLICE_BYTES``)."""
    _, offsets = flatten_bytes(texts)
    slice_starts = np.flatnonzero(
        is_run_start(offsets[:-1] // (size or SLICE_BYTES))
    ).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``SLICE_BYTES`` of data in ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[column])
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def wrap_texts(texts: pa.Array, before: bytes = b"", after: bytes = b"") -> pa.Array:
    """Return each text as bytes, prefixed with ``before`` and suffixed with ``after``."""
    before, after, separator = (
        pa.scalar(value, pa.large_binary()) for value in (before, after, b"")
    )
    return pc.binary_join_element_wise(
        before, texts.cast(pa.large_binary()), after, separator
    )


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through the translation table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def count_characters(texts: pa.Array, characters: str) -> np.ndarray:
    """Count the total occurrences of the given ASCII characters in each text."""
    data, offsets = flatten_bytes(texts)
    is_match = translate_bytes(
        data, bytes(chr(code) in characters for code in range(256))
    ).view(bool)
    return np.diff(np.searchsorted(np.flatnonzero(is_match), offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def lookup_indices(known_values: pa.Array, distinct_values: pa.Array) -> np.ndarray:
    """Return each value's index in ``known_values``, or -1. Only the smaller array, ``distinct_values``, is hashed."""
    positions = (
        pc.index_in(known_values, value_set=distinct_values).fill_null(-1).to_numpy()
    )
    indices = np.full(len(distinct_values), -1)
    indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
    return indices


class TokenizedBatch:
    """A batch of texts split into words using a table from ``build_translation_table``.

    ``data`` holds all words in order, each followed by one space. Word ``i`` starts at offset ``bounds[i]`` in
    ``data`` and comes from byte offset ``source[i]`` of text ``owner[i]``. Text ``t`` has ``counts[t]`` words,
    starting at word index ``first[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        raw_bytes, text_offsets = flatten_bytes(wrap_texts(texts, after=b" "))
        translated = translate_bytes(raw_bytes, translation_table)
        in_word = translated != SPACE
        prev_in_word = np.roll(in_word, 1)
        starts, ends = np.flatnonzero(in_word != prev_in_word).reshape(-1, 2).T
        self.data = translated[in_word | prev_in_word]
        self.lengths = ends - starts
        self.bounds = lengths_to_offsets(self.lengths + 1)
        self.first = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.source = starts - text_offsets[self.owner]

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words as bytes, and each word's index in that vocabulary."""
        encoded = to_binary_array(self.data, self.bounds).dictionary_encode()
        return pc.binary_slice(
            encoded.dictionary, 0, -1
        ), encoded.indices.to_numpy().astype(np.int64)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the starting word index of every window of ``size`` consecutive words within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - size + 1, 0))

    def joined(self, starts: np.ndarray, sizes: np.ndarray | int) -> Iterator[bytes]:
        """Iterate over windows of consecutive words as space-separated bytes."""
        slices = map(
            slice,
            memoryview(self.bounds[starts]),
            memoryview(self.bounds[starts + sizes] - 1),
        )
        return map(self.data.tobytes().__getitem__, slices)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return np.bincount(self.owner, values, len(self.counts))
