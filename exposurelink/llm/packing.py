"""Pack tokenized documents into training sequences using hierarchical best-fit bin packing.

Each task tokenizes and packs its own partition and emits nearly full bins immediately, so most tokens are never
shuffled. Underfilled bins become the items of a tree reduction, where each round merges adjacent partitions until
one remains. The merge rounds shuffle only bin sizes, not tokens.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    concat_ranges,
    split_batches,
)
from exposurelink.llm.corpus import text_or_empty
from exposurelink.llm.token_ids import Encoder
from exposurelink.sources.workspace import materialize

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")

# Approximate number of tokens a task buffers before packing, which bounds its memory usage.
TOKENS_PER_LOAD = 8 << 20

# A sequence ID stores its source partition ID in the high bits, shifted left by this amount.
_TASK_SHIFT = 33
_PIECES_PER_BATCH = 1024


@dataclass(frozen=True)
class PackingConfig:
    """Bin packing settings. Sequences hold up to ``capacity`` tokens and count as full within ``slack`` of that.

    Each round merges groups of ``fan_in`` nodes. A node carries over at most ``carry`` of its emptiest bins and
    emits the rest unchanged, so the size of each merge is bounded regardless of corpus size.
    """

    capacity: int = 4096
    slack: int = 4
    fan_in: int = 8
    carry: int = 8192

    def __post_init__(self):
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError("capacity must be at least 1 and fan_in at least 2")

    def best_fit(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign items to bins using best-fit decreasing.

        Returns each item's bin ID (the index of the bin's first item), its offset, and whether the bin is carried over.
        """
        bins = np.empty(len(sizes), np.int64)
        offsets = np.empty(len(sizes), np.int64)
        available_bins: list[tuple[int, int]] = []
        order = np.argsort(-sizes, kind="stable")
        for item, size in zip(order.tolist(), sizes[order].tolist()):
            best_index = bisect_left(available_bins, (size, -1))
            remaining, bin_id = (
                available_bins.pop(best_index)
                if best_index < len(available_bins)
                else (self.capacity, item)
            )
            bins[item], offsets[item] = bin_id, self.capacity - remaining
            if remaining > size:
                insort(available_bins, (remaining - size, bin_id))
        underfilled = [
            bin_id
            for remaining, bin_id in reversed(available_bins)
            if remaining > self.slack
        ]
        return bins, offsets, np.isin(bins, underfilled[: self.carry])


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its ``ids`` (little-endian uint32) and position.

    ``end_id`` is appended to each document's token IDs. Only documents that exceed the capacity are split, into
    full chunks plus a remainder; ``piece`` is the zero-based chunk index and ``start`` its token offset in the
    document. Chunks within a ``sequence_id`` are contiguous from ``offset`` 0. The tokenizer file is read only on
    the driver.

    Null or empty text yields one chunk holding only ``end_id``. Duplicate rows and null IDs are packed normally,
    and equal-length chunks are packed in input order. Other columns are ignored; empty input produces empty output.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty())
    ).toDF("doc_id", "text")
    chunks = materialize(
        texts.mapInArrow(
            partial(
                _pack_partition, tokenizer=tokenizer, end_id=end_id, packing=packing
            ),
            "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint, "
            "is_open boolean",
        )
    )
    residual = materialize(
        chunks.filter("is_open").withColumnRenamed("sequence_id", "leaf")
    )
    merged = residual.join(_merge_bins(residual, packing), "leaf").withColumn(
        "offset", F.expr("offset + shift")
    )
    return (
        chunks.filter(~F.col("is_open"))
        .select(*PIECE_COLUMNS)
        .union(merged.select(*PIECE_COLUMNS))
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per training sequence: ``length``, ``ids``, ``doc_ids`` and their ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks)
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    packing: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    chunk_batches = (
        _tokenize_and_chunk(batch, tokenizer.value["encoder"], end_id, packing.capacity)
        for batch in split_batches(batches, "text")
    )
    base_sequence_id = TaskContext.get().partitionId() << _TASK_SHIFT
    for chunks in _buffer_batches(chunk_batches):
        bins, offsets, is_open = packing.best_fit(chunks["length"].to_numpy())
        for name, values in (
            ("sequence_id", base_sequence_id + bins),
            ("offset", offsets),
            ("is_open", is_open),
        ):
            chunks = chunks.append_column(name, pa.array(values))
        yield from chunks.to_batches(_PIECES_PER_BATCH)
        base_sequence_id += chunks.num_rows


def _tokenize_and_chunk(
    texts: pa.RecordBatch, encoder: Encoder, end_id: int, capacity: int
) -> pa.RecordBatch:
    ids, bounds = encoder.encode(texts["text"])
    ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(bounds) + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"].take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": chunk_lengths,
            "ids": to_binary_array(
                ids, ids.itemsize * lengths_to_offsets(chunk_lengths)
            ).cast(pa.binary()),
        }
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        n_tokens += batch["length"].to_numpy().sum()
        if n_tokens >= TOKENS_PER_LOAD:
            yield pa.Table.from_batches(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_bins(residual: DataFrame, packing: PackingConfig) -> DataFrame:
    """Merge underfilled bins, mapping each ``leaf`` bin to its final ``sequence_id`` and offset (``shift``)."""

    def repack_group(leaves: pa.Table) -> pa.Table:
        sequence_ids, item_indices = np.unique(
            leaves["sequence_id"].to_numpy(), return_inverse=True
        )
        bins, offsets, is_open = packing.best_fit(
            np.bincount(item_indices, leaves["size"].to_numpy()).astype(np.int64)
        )
        shifts = leaves["shift"].to_numpy() + offsets[item_indices]
        assignments = {
            "sequence_id": sequence_ids[bins[item_indices]],
            "shift": shifts,
            "is_open": is_open[item_indices],
        }
        return pa.table(
            {name: leaves[name] for name in ("leaf", "size", "node")} | assignments
        )

    leaves = residual.groupBy("leaf").agg(F.sum("length").alias("size"))
    open_bins = leaves.withColumns(
        {
            "node": F.shiftright("leaf", _TASK_SHIFT),
            "sequence_id": F.col("leaf"),
            "shift": F.lit(0).cast("bigint"),
            "is_open": F.lit(True),
        }
    )
    max_node = open_bins.agg(F.max("node")).first()[0] or 1
    closed_bins = []
    while max_node:
        max_node //= packing.fan_in
        grouped = open_bins.withColumn(
            "node", F.floor(F.col("node") / packing.fan_in)
        ).groupBy("node")
        packed = materialize(
            grouped.applyInArrow(repack_group, open_bins.schema.toNullable())
        )
        closed_bins.append(packed.filter(~F.col("is_open")))
        open_bins = packed.filter("is_open")
    return reduce(lambda acc, df: acc.union(df), closed_bins, open_bins).select(
        "leaf", "sequence_id", "shift"
    )
