"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash index, so the corpus is never shuffled. Tasks look up
every window of their documents and verify each candidate match against its text to rule out hash collisions.
"""

import math
import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.binding import bind_once
from exposurelink.llm.batches import (
    TokenizedBatch,
    concat_ranges,
    iter_text_slices,
    is_run_start,
    with_text_columns,
    build_translation_table,
)
from exposurelink.llm.corpus import text_or_empty
from exposurelink.sources.workspace import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_RULE = build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), lower=True
)

# Above this total size, the benchmark windows are broadcast in shards that are searched sequentially.
BROADCAST_BYTES = 64 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of leading hash bits that index the prefilter, which rejects most windows before the binary search.
_FILTER_BITS = 23


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Flag the words in each document that are covered by an n-gram from the ``(item_id, text)`` benchmark.

    Matching ignores ASCII case and punctuation. An item shorter than ``window_words`` yields one window, or none
    if it has no words. Adds ``n_words``, ``n_hit``, ``contaminated``, ``spans`` (UTF-8 byte ranges of the matches),
    ``clean_text`` (the text with those spans removed) and ``item_ids`` (distinct matched IDs, sorted as strings).

    Null text has no words and stays null, and long text is not truncated. Each input row yields one output row
    regardless of its ID, and existing output columns are overwritten. Items with a null ID flag words but are not
    listed, duplicate items count once, and an empty benchmark flags nothing.
    """
    output_cols = (
        "n_words",
        "n_hit",
        "contaminated",
        "spans",
        "clean_text",
        "item_ids",
    )
    df = documents.drop(*output_cols).select(
        F.struct("*").alias("row"),
        "text",
        F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    for windows in _broadcast_windows(benchmark, window_words):
        scan_schema = "n_words bigint, more_hits array<int>, more_items array<string>"
        df = with_text_columns(
            df, scan_schema, partial(_scan_for_contamination, windows=windows)
        ).withColumns(
            {
                "hits": F.array_union("hits", "more_hits"),
                "item_ids": F.array_union("item_ids", "more_items"),
            }
        )
    has_hits = F.size("hits") > 0
    removal_schema = "spans array<struct<start: int, end: int>>, rest binary"
    return with_text_columns(
        df,
        removal_schema,
        _remove_contaminated_spans,
        F.when(has_hits, text_or_empty()).otherwise(""),
        F.col("hits"),
    ).select(
        "row.*",
        "n_words",
        F.size("hits").cast("bigint").alias("n_hit"),
        has_hits.alias("contaminated"),
        "spans",
        F.when(has_hits, F.col("rest").cast("string"))
        .otherwise(F.col("text"))
        .alias("clean_text"),
        F.sort_array("item_ids").alias("item_ids"),
    )


def _broadcast_windows(benchmark: DataFrame, size: int) -> list[Broadcast]:
    def build_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, size), " ")
        )

    words = F.regexp_extract_all(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase),
        F.lit(WORD),
        0,
    )
    windows = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        F.explode(bind_once(words, build_windows)).alias("window"),
    )
    windows = materialize(windows.filter(F.col("window") != "").distinct())
    estimated_bytes = windows.agg(
        F.sum(F.octet_length(F.concat_ws("", "window", "item")) + 24)
    ).first()[0]
    n_shards = math.ceil((estimated_bytes or 1) / BROADCAST_BYTES)
    shards = (
        windows.filter(F.pmod(F.xxhash64("window", "item"), n_shards) == shard_id)
        for shard_id in range(n_shards)
    )
    return [
        benchmark.sparkSession.sparkContext.broadcast(
            _build_window_index(shard.toArrow())
        )
        for shard in shards
    ]


def _build_window_index(windows: pa.Table) -> dict:
    """Build a hash-sorted index of distinct windows and their item IDs, with a prefilter and the window sizes."""
    grouped = windows.group_by("window").aggregate([("item", "list")])
    texts = grouped["window"].combine_chunks()
    items = grouped["item_list"].combine_chunks()
    hashes = np.zeros(len(texts), np.uint64)
    sizes = np.zeros(len(texts), np.int64)
    for chunk in iter_text_slices(texts):
        words = TokenizedBatch(texts[chunk], _WORD_RULE)
        hashes[chunk], sizes[chunk] = (
            _WindowHashes(words).of(words.first[:-1], words.counts),
            words.counts,
        )
    order = np.argsort(hashes)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[hashes >> 64 - _FILTER_BITS] = True
    return {
        "occupied": prefilter,
        "hashes": hashes[order],
        "texts": texts.take(order).cast(pa.binary()),
        "items": items.take(order),
        "sizes": np.unique(sizes).tolist(),
    }


class _WindowHashes:
    """Polynomial rolling hashes of word windows, O(1) per window. Words are hashed by length and first 8 bytes."""

    def __init__(self, words: TokenizedBatch):
        padded = np.append(words.data, np.zeros(8, np.uint8))
        prefixes = np.ndarray(len(words.data), "<u8", padded, strides=(1,))[
            words.bounds[:-1]
        ]
        lengths = words.lengths.astype(np.uint64)
        unused_bits = 64 - 8 * np.minimum(lengths, 8)
        mixed = (
            (prefixes << unused_bits >> unused_bits) ^ (lengths << 58)
        ) * _MULTIPLIER
        powers = np.full(len(mixed), _MULTIPLIER).cumprod()
        self._inverse_powers = np.full(
            len(mixed), pow(int(_MULTIPLIER), -1, 1 << 64), np.uint64
        ).cumprod()
        self._sums = np.append(np.uint64(0), ((mixed ^ mixed >> 32) * powers).cumsum())

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + sizes] - self._sums[starts]) * self._inverse_powers[
            starts
        ]


def _scan_for_contamination(texts: pa.Array, windows: Broadcast) -> tuple:
    """Return the word count, matched word positions and matched item IDs for each text."""
    window_index = windows.value
    words = TokenizedBatch(texts, _WORD_RULE)
    hashes = _WindowHashes(words)
    coverage_deltas = np.zeros(len(words.owner) + 1, np.int64)
    match_keys = [np.empty(0, np.int64)]
    for size in window_index["sizes"]:
        starts, entries = _find_window_matches(words, hashes, size, window_index)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + size] -= 1
        match_keys.append(words.owner[starts] << 32 | entries)
    hit_indices = np.flatnonzero(np.cumsum(coverage_deltas))
    positions = (hit_indices - words.first[words.owner[hit_indices]]).astype(np.int32)

    item_id_sets = [set() for _ in range(len(texts))]
    text_indices, entries = np.divmod(np.unique(np.concatenate(match_keys)), 1 << 32)
    for text_index, ids in zip(
        text_indices.tolist(), window_index["items"].take(entries).to_pylist()
    ):
        item_id_sets[text_index].update(ids)
    item_ids = [list(ids - {None}) for ids in item_id_sets]
    return (
        words.counts,
        pa.ListArray.from_arrays(np.searchsorted(hit_indices, words.first), positions),
        item_ids,
    )


def _find_window_matches(
    words: TokenizedBatch, hashes: _WindowHashes, size: int, window_index: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and index entry of each matching window of ``size`` words."""
    starts = words.window_starts(size)
    query_hashes = hashes.of(starts, size)
    is_candidate = window_index["occupied"][query_hashes >> 64 - _FILTER_BITS]
    lower, upper = (
        np.searchsorted(window_index["hashes"], query_hashes[is_candidate], side)
        for side in ("left", "right")
    )
    starts = np.repeat(starts[is_candidate], upper - lower)
    entries = concat_ranges(lower, upper - lower)
    is_equal = np.asarray(
        pc.equal(
            pa.array(words.joined(starts, size), pa.binary()),
            window_index["texts"].take(entries),
        )
    )
    return starts[is_equal], entries[is_equal]


def _remove_contaminated_spans(texts: pa.Array, hits: pa.Array) -> tuple[list, list]:
    """For each text, return the byte spans of consecutive matched words and the bytes left after removing them."""
    words = TokenizedBatch(texts, _WORD_RULE)
    hit_indices = np.sort(
        np.repeat(words.first[:-1], hits.value_lengths()) + hits.flatten().to_numpy()
    )
    is_span_start = is_run_start(
        hit_indices - np.arange(len(hit_indices))
    ) | is_run_start(words.owner[hit_indices])
    first_words = hit_indices[is_span_start]
    last_words = hit_indices[np.roll(is_span_start, -1)]
    spans = [[] for _ in range(len(texts))]
    for text_index, *span in zip(
        words.owner[first_words],
        words.source[first_words],
        words.source[last_words] + words.lengths[last_words],
    ):
        spans[text_index].append(tuple(span))

    def remove_spans(data: bytes, text_spans: list) -> bytes:
        boundaries = [0, *(offset for span in text_spans for offset in span), len(data)]
        return b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    return spans, list(
        map(remove_spans, texts.cast(pa.large_binary()).to_pylist(), spans)
    )
