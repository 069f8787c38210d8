"""Exact substring deduplication: use suffix arrays to remove every passage that occurs more than once in a corpus.

A single suffix array over the corpus would shuffle many times the corpus size. Instead, windows are partitioned by
anchor (see ``segments``), and each task builds suffix arrays over its own partition:

1. A segment with a unique anchor cannot contain a repeat, so it is filtered out before segment bytes are shuffled.
2. Identical segments are deduplicated and shuffled once, with a copy count.
3. Segments are partitioned by their anchor's first occurrence, so adjacent segments are co-located and can be
   merged back into contiguous text.
4. An anchor with too many distinct segments for one task is split using longer anchors, up to the full window.

These steps are lossless: identical windows always end up adjacent in the same suffix array. Anchors and digests
can be skewed, so they are pre-aggregated within each task and joined only between materialized tables, which lets
adaptive query execution split a hot key across tasks.

Passages that meet the word threshold but are shorter than a window are rare, and are matched by digest instead.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.binding import bind_once
from exposurelink.llm.batches import (
    AS_WRITTEN,
    TokenizedBatch,
    lengths_to_offsets,
    flatten_bytes,
    split_batches,
    is_run_start,
    with_text_columns,
)
from exposurelink.llm.corpus import row_key, text_or_empty
from exposurelink.llm.segments import split_into_segments
from exposurelink.llm.suffix_array import (
    shares_prefix_with_previous,
    build_suffix_array,
)
from exposurelink.operators.rows import repartition_for_parallelism
from exposurelink.sources.workspace import materialize

SPANS = "array<struct<start: int, end: int>>"

# Approximate number of input bytes per suffix array within a task.
BYTES_PER_ARRAY = 1 << 20

# Anchors with few distinct segments are co-located with others that first occur in the same block of a text.
FEW_VARIANTS = 16
BLOCK_BYTES = 1 << 14

# Anchors with more distinct segments than this are treated as skewed and split.
VARIANTS_PER_ANCHOR = 1024

# Target segments per task when reading materialized results. Splitting skewed anchors produces many small files.
SEGMENTS_PER_TASK = 250_000


def remove_repeated_passages(
    documents: DataFrame,
    length: int = 400,
    whole_characters: bool = False,
    words: int | None = None,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    Adds ``spans``, the merged, end-exclusive byte ranges removed, and ``kept``, the remaining bytes. All occurrences
    are removed, including overlapping ones and those within one document; matches never cross document boundaries.
    With ``whole_characters``, spans are extended so that ``kept`` is valid UTF-8. With ``words``, repeated substrings
    of that many words (split on ASCII whitespace) are also removed, regardless of byte length.

    Duplicate rows count as repeats regardless of their ids. Null, empty and short texts have nothing removed, and
    long texts are not truncated. Empty input gives empty output. Existing output columns are overwritten.
    """
    if length < 1:
        raise ValueError("length must be positive")
    if words is not None and words < 2:
        raise ValueError("words must be at least 2")
    texts = documents.select(
        row_key().alias("key"),
        F.lit(1).cast("bigint").alias("copies"),
        text_or_empty().cast("binary").alias("data"),
    )
    anchor_lengths = sorted({max(length // 3, 1), length - length // 12, length})
    repeated_spans = _find_repeated_spans(texts, length, anchor_lengths)
    if words is not None:
        all_spans = repeated_spans.unionByName(
            _find_short_passage_spans(texts, length, words)
        )
        repeated_spans = all_spans.groupBy("key").agg(
            F.flatten(F.collect_list("covered")).alias("covered")
        )
    keyed_df = documents.drop("spans", "kept").select(
        row_key().alias("key"), F.struct("*").alias("row")
    )
    text_bytes = F.coalesce("row.text", F.lit("")).cast("binary")
    deduplicated_df = with_text_columns(
        keyed_df.join(repeated_spans, "key", "left"),
        f"spans {SPANS}, kept binary",
        partial(_remove_spans, whole_characters=whole_characters),
        F.when(F.col("covered").isNotNull(), text_bytes),
        F.col("covered"),
    )
    return deduplicated_df.select(
        "row.*", "spans", F.coalesce("kept", text_bytes).alias("kept")
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Return the merged spans ``covered`` by repeated windows, for each text ``key`` that has any."""
    anchor_length, *longer_anchor_lengths = anchor_lengths
    segments = materialize(split_into_segments(texts, length, anchor_length))
    n_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        segments.count() // SEGMENTS_PER_TASK,
    )

    def checkpoint(rows: DataFrame) -> DataFrame:
        return materialize(rows).coalesce(n_partitions)

    candidates = _filter_shared_anchors(segments.coalesce(n_partitions), checkpoint)
    distinct_segments = checkpoint(_deduplicate_segments(candidates))
    routes = checkpoint(_assign_routes(distinct_segments))
    routed_segments = _with_segment_data(
        distinct_segments.join(routes, "anchor").drop("anchor"), texts, length
    )
    is_skewed = F.col("variants") > VARIANTS_PER_ANCHOR
    if longer_anchor_lengths and not routes.filter(is_skewed).isEmpty():
        routed_segments = checkpoint(routed_segments)
        skewed_segments = routed_segments.filter(is_skewed).select(
            F.col("digest").alias("key"), "copies", "data"
        )
        skewed_matches = _find_repeated_spans(
            skewed_segments, length, longer_anchor_lengths
        ).withColumnRenamed("key", "digest")
        matches = checkpoint(
            _search_segments(routed_segments.filter(~is_skewed), length)
        ).unionByName(checkpoint(skewed_matches))
    else:
        matches = checkpoint(_search_segments(routed_segments, length))
    matched_segments = candidates.select("key", "start", "digest").join(
        matches, "digest"
    )
    spans = matched_segments.select(
        "key", F.col("start").alias("offset"), F.inline("covered")
    )
    absolute_span = F.struct(
        *((F.col("offset") + F.col(field)).alias(field) for field in ("start", "end"))
    )
    return spans.groupBy("key").agg(
        bind_once(F.sort_array(F.collect_set(absolute_span)), _merge_spans).alias(
            "covered"
        )
    )


def _find_short_passage_spans(texts: DataFrame, length: int, words: int) -> DataFrame:
    """Return, per text ``key``, the spans ``covered`` by repeats of ``words`` words that fit in ``length`` bytes.

    A passage can start or end mid-word, so its core (last byte of the first word to first byte of the last word) is
    matched first. The match is then extended into the first and last words for as long as it still repeats.
    """

    def extract_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_short_cores(batch, length, words)
            for batch in split_batches(batches, "data")
        )

    cores = texts.mapInArrow(
        extract_cores,
        "key binary, start int, end int, digest binary, head binary, tail binary",
    )
    extensions = F.explode(F.sequence(-F.length("head"), F.length("tail")))
    extended_cores = _find_duplicate_rows(cores, "digest").withColumn(
        "reach", extensions
    )
    extension = F.col("reach")
    n_before = F.greatest(-extension, F.lit(0))
    n_after = F.greatest(extension, F.lit(0))
    passages = extended_cores.select(
        "key",
        F.struct(
            (F.col("start") - n_before).alias("start"),
            (F.col("end") + n_after).alias("end"),
        ).alias("span"),
        "digest",
        F.substring("head", -n_before, n_before).alias("head"),
        F.substring("tail", 1, n_after).alias("tail"),
    )
    duplicates = _find_duplicate_rows(passages, "digest", "head", "tail")
    return duplicates.groupBy("key").agg(
        bind_once(F.sort_array(F.collect_set("span")), _merge_spans).alias("covered")
    )


def _extract_short_cores(
    texts: pa.RecordBatch, length: int, count: int
) -> pa.RecordBatch:
    """Extract ``count``-word cores under ``length`` bytes, plus as much of their first and last words as fits."""
    words = TokenizedBatch(texts["data"], AS_WRITTEN)
    first_word = words.window_starts(count)
    starts, ends = (
        words.source[first_word] + words.lengths[first_word] - 1,
        words.source[first_word + count - 1] + 1,
    )
    is_short = ends - starts < length
    first_word, starts, ends = first_word[is_short], starts[is_short], ends[is_short]
    n_before, n_after = (
        np.minimum(words.lengths[word] - 1, length - ends + starts)
        for word in (first_word, first_word + count - 1)
    )
    data, offsets = flatten_bytes(texts["data"])
    data, row_indices = data.tobytes(), words.owner[first_word]

    def slice_bytes(low: np.ndarray, high: np.ndarray) -> Iterator[bytes]:
        return map(
            data.__getitem__,
            map(
                slice,
                (offsets[row_indices] + low).data,
                (offsets[row_indices] + high).data,
            ),
        )

    return pa.record_batch(
        {
            "key": texts["key"].take(row_indices),
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "digest": pa.array(
                (sha256(core).digest()[:16] for core in slice_bytes(starts, ends)),
                pa.binary(),
            ),
            "head": pa.array(slice_bytes(starts - n_before, starts), pa.binary()),
            "tail": pa.array(slice_bytes(ends, ends + n_after), pa.binary()),
        }
    )


def _find_duplicate_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Return all rows whose values in ``columns`` occur more than once."""
    rows = materialize(rows)
    duplicate_keys = (
        rows.groupBy(*columns).count().filter(F.col("count") > 1).drop("count")
    )
    return rows.join(materialize(duplicate_keys), list(columns))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be sorted, as with fixed-length windows."""
    first_spans = F.filter(
        spans,
        lambda span, i: ~(F.get(spans, i - 1)["end"] >= span["start"]).eqNullSafe(True),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: ~(F.get(spans, i + 1)["start"] <= span["end"]).eqNullSafe(True),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _filter_shared_anchors(
    segments: DataFrame, stored: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    occurrences = F.sum(F.col("copies") + F.col("recurs").cast("int")).alias(
        "occurrences"
    )
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(occurrences)
        .filter(F.col("occurrences") > 1)
        .select("anchor")
    )
    return stored(segments.drop("recurs").join(stored(shared_anchors), "anchor"))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments by digest, keeping the first occurrence and summing ``copies``."""
    first = F.min(F.struct("key", "start", "windows", "anchor")).alias("first")
    return (
        segments.groupBy("digest")
        .agg(F.sum("copies").alias("copies"), first)
        .select("digest", "copies", "first.*")
    )


def _assign_routes(distinct_segments: DataFrame) -> DataFrame:
    """Return the distinct segment count (``variants``) and partition key (``route``) for each ``anchor``."""
    first_block_hash = F.xxhash64(
        F.min(F.struct("key", F.floor(F.col("start") / BLOCK_BYTES)))
    )
    route = F.when(F.count("*") <= FEW_VARIANTS, first_block_hash).otherwise(
        F.col("anchor")
    )
    return distinct_segments.groupBy("anchor").agg(
        F.count("*").alias("variants"), route.alias("route")
    )


def _with_segment_data(segments: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add each segment's bytes as ``data``. Each text is joined once, regardless of its segment count."""
    columns = segments.columns

    def extract_segment_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data"):
            data, offsets = flatten_bytes(batch["data"])
            rows = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
            starts = (
                np.repeat(offsets[:-1], batch["segments"].value_lengths())
                + rows["start"].to_numpy()
            )
            ends = starts + rows["windows"].to_numpy() + length - 1
            segment_bytes = map(
                data.tobytes().__getitem__, map(slice, starts.data, ends.data)
            )
            yield rows.append_column("data", pa.array(segment_bytes, pa.binary()))

    segments_by_key = segments.groupBy("key").agg(
        F.collect_list(F.struct(*columns)).alias("segments")
    )
    source_texts = (
        texts.select("key", "data").join(segments_by_key, "key").dropDuplicates(["key"])
    )
    return source_texts.mapInArrow(
        extract_segment_bytes, segments.schema.toNullable().add("data", "binary")
    )


def _search_segments(segments: DataFrame, length: int) -> DataFrame:
    """Return the spans ``covered`` by repeated windows, for each segment ``digest`` that has any."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeats_in_batch(batch, length)
            for batch in _rebatch_by_route(batches, length)
        )

    columns = ["route", "key", "start", "windows", "copies", "digest", "data"]
    partitioned_df = repartition_for_parallelism(
        segments.select(*columns), "route"
    ).sortWithinPartitions("route", "key", "start")
    return partitioned_df.mapInArrow(
        search_partition, f"digest binary, covered {SPANS}"
    )


def _rebatch_by_route(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted segments into batches of about ``BYTES_PER_ARRAY`` bytes without splitting a route."""
    buffer = None
    for batch in split_batches(batches, "data"):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        route_starts = np.flatnonzero(is_run_start(buffer["route"].to_numpy()))
        byte_offsets = lengths_to_offsets(_count_new_bytes(buffer, length))[
            route_starts
        ]
        split_points = route_starts[
            is_run_start(byte_offsets // BYTES_PER_ARRAY)
        ].tolist()
        yield from (
            buffer[start:end] for start, end in zip(split_points, split_points[1:])
        )
        buffer = buffer[split_points[-1] :]
    if buffer is not None:
        yield buffer


def _count_new_bytes(segments: pa.RecordBatch, length: int) -> np.ndarray:
    """Count each segment's bytes, excluding the overlap when it directly continues the previous segment."""
    key, start, windows = (
        segments[name].to_numpy(zero_copy_only=False)
        for name in ("key", "start", "windows")
    )
    is_contiguous = (key[1:] == key[:-1]) & (start[1:] == (start + windows)[:-1])
    return windows + (length - 1) * np.append(True, ~is_contiguous)


def _find_repeats_in_batch(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    new_byte_counts = _count_new_bytes(segments, length)
    window_counts = segments["windows"].to_numpy()
    concatenated = b"".join(
        data[-count:]
        for data, count in zip(segments["data"].to_pylist(), new_byte_counts.tolist())
    )
    text = np.frombuffer(concatenated, np.uint8)
    ends = np.cumsum(new_byte_counts) - length + 1
    starts = ends - window_counts

    # Weight each window by its segment's copy count, capped at 2. Positions between segments get weight 0.
    weight_deltas = np.zeros(len(text) + 1, np.int8)
    copies = np.minimum(segments["copies"].to_numpy(), 2)
    weight_deltas[starts] += copies
    weight_deltas[ends] -= copies
    weights = np.cumsum(weight_deltas[:-1], dtype=np.int8)

    suffix_array = build_suffix_array(text)
    group_ids = np.cumsum(~shares_prefix_with_previous(text, suffix_array, length))
    repeat_starts = np.sort(
        suffix_array[
            (np.bincount(group_ids, weights[suffix_array])[group_ids] > 1)
            & (weights[suffix_array] > 0)
        ]
    )

    segment_indices = np.searchsorted(starts, repeat_starts, "right") - 1
    is_span_start = is_run_start(
        repeat_starts - np.arange(len(repeat_starts))
    ) | is_run_start(segment_indices)
    offsets = (repeat_starts - starts[segment_indices]).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [offsets[is_span_start], offsets[np.roll(is_span_start, -1)] + length],
        ["start", "end"],
    )
    matched_indices, span_counts = np.unique(
        segment_indices[is_span_start], return_counts=True
    )
    covered = pa.ListArray.from_arrays(lengths_to_offsets(span_counts), spans)
    return pa.record_batch(
        {"digest": segments["digest"].take(matched_indices), "covered": covered}
    )


def _remove_spans(
    texts: pa.Array, covered: pa.Array, whole_characters: bool
) -> tuple[list, list]:
    """Return each text's merged spans and remaining bytes. Texts without spans are passed and returned as null."""
    removed_spans, remaining_texts = [], []
    for data, spans in zip(texts.to_pylist(), covered.to_pylist()):
        boundaries = []
        for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
            while whole_characters and start and _is_continuation_byte(data, start):
                start -= 1
            while whole_characters and _is_continuation_byte(data, end):
                end += 1
            if boundaries and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], end)
            else:
                boundaries += [start, end]
        starts, ends = boundaries[::2], boundaries[1::2]
        removed_spans.append(list(zip(starts, ends)))
        remaining_texts.append(
            data
            and b"".join(
                data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
            )
        )
    return removed_spans, remaining_texts


def _is_continuation_byte(data: bytes, index: int) -> bool:
    return index < len(data) and data[index] & 0xC0 == 0x80
