"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using a grid-based similarity join.

Each fingerprint is split into segments, and the popcounts of the segments are its grid coordinates. Flipping a bit
moves the point by one cell, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints. Any two points within the threshold have a midpoint cell, so each point is exploded to
its neighbouring cells and joined on the cell. Candidate pairs are then verified by exact Hamming distance. The join
has no false negatives.
"""

import itertools
import json
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from exposurelink.llm.batches import (
    LOWER_CASED,
    TokenizedBatch,
    concat_ranges,
    is_run_start,
    with_text_columns,
)
from exposurelink.llm.corpus import row_key
from exposurelink.operators.components import connected_components
from exposurelink.operators.joins import sample_for_skew, salted_join, tiles
from exposurelink.operators.rows import top_k_per_group
from exposurelink.sources.workspace import materialize

SEED = 42

# Mask for the low bit of each segment. Two-bit segments give the finest grid (3^32 cells) and the fewest candidates.
_LOW_BITS = 0x5555555555555555

_SHINGLES_PER_STEP = 1 << 15


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id`` (the minimum id in its component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; cost grows steeply with this
    threshold. A text shorter than ``shingle_words`` forms a single shingle, and long texts are not truncated. Null
    texts and texts without words have fingerprint 0, and tied bits are set to 0. Duplicate rows are preserved. Rows
    with a null id are matched as usual, and ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(
        documents.select("doc_id", "text", F.spark_partition_id().alias("part")),
        shingle_words,
    )
    groups = _min_per_group(fingerprints, F.col("doc_id"), max_distance)
    # Look up each fingerprint once per input partition, so duplicates stay distributed and do not skew the join.
    partition_groups = (
        fingerprints.select("fingerprint", "part")
        .distinct()
        .join(groups, "fingerprint")
    )
    grouped = fingerprints.join(partition_groups, ["fingerprint", "part"])
    return grouped.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    fingerprints = _compute_fingerprints(
        documents.select("doc_id", "text", row_key().alias("key")), shingle_words
    )
    groups = _min_per_group(
        fingerprints, F.struct(F.col("doc_id").isNull(), "doc_id", "key"), max_distance
    )
    rows = documents.select(row_key().alias("key"), F.struct("*").alias("row"))
    deduplicated = top_k_per_group(rows, ["key"], ["row.doc_id"], 1)
    return deduplicated.join(
        groups.select("least.key").distinct(), "key", "left_semi"
    ).select("row.*")


def find_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``."""

    def build_join_sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        return _explode_neighbour_cells(
            rows, "a", (max_distance + 1) // 2
        ), _explode_neighbour_cells(rows, "b", max_distance // 2)

    left, right, join_keys = tiles(
        *build_join_sides(fingerprints),
        "cell",
        ("a", "b"),
        build_join_sides(sample_for_skew(fingerprints)),
    )
    manhattan = _hamming_distance("a_point", "b_point")
    distance_a = _hamming_distance("a_point", "cell")
    distance_b = _hamming_distance("b_point", "cell")
    is_midpoint = (distance_a + distance_b == manhattan) & (
        distance_a - distance_b
    ).between(0, 1)
    candidates = left.join(right, join_keys).filter(
        (F.col("a") < F.col("b")) & (manhattan <= max_distance) & is_midpoint
    )
    return (
        candidates.filter(_hamming_distance("a", "b") <= max_distance)
        .select("a", "b")
        .distinct()
    )


def grid_point(fingerprint: Column) -> Column:
    """Replace each two-bit segment with its popcount, unary-encoded as 00, 01 or 11.

    With this encoding, the Manhattan distance between two points equals their Hamming distance.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _explode_neighbour_cells(
    fingerprints: DataFrame, name: str, radius: int
) -> DataFrame:
    """Emit each fingerprint and its grid point once per ``cell`` within Manhattan distance ``radius``."""
    flips = (
        bits
        for size in range(radius + 1)
        for bits in itertools.combinations(range(64), size)
    )
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in flips], np.uint64
    ).view(np.int64)
    mask_col = F.explode(
        F.from_json(F.lit(json.dumps(flip_masks.tolist())), "array<bigint>")
    ).alias("move")
    points = fingerprints.select(
        "fingerprint", grid_point(F.col("fingerprint")).alias("point"), mask_col
    )
    cells = points.select(
        "fingerprint", "point", F.col("point").bitwiseXOR(F.col("move")).alias("cell")
    )
    is_on_grid = grid_point(F.col("cell")) == F.col("cell")
    return cells.filter(is_on_grid).toDF(name, f"{name}_point", "cell")


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))


def _min_per_group(
    fingerprints: DataFrame, order: Column, max_distance: int
) -> DataFrame:
    """Deduplicate by ``fingerprint``, then return each one with its component's minimum ``order`` as ``least``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(order).alias("least"))
    )
    components = connected_components(
        find_similar_fingerprints(distinct, max_distance)
    ).toDF("fingerprint", "component")
    component_mins = (
        distinct.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("least").alias("linked"))
    )
    fingerprint_mins = salted_join(
        components, component_mins, "component", ["fingerprint"]
    )
    grouped = distinct.join(fingerprint_mins, "fingerprint", "left")
    return grouped.select("fingerprint", F.coalesce("linked", "least").alias("least"))


def _compute_fingerprints(rows: DataFrame, shingle_words: int) -> DataFrame:
    hashed = with_text_columns(
        rows, "fingerprint bigint", partial(_simhash, shingle_words=shingle_words)
    )
    return materialize(hashed.drop("text"))


def _simhash(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray]:
    words = TokenizedBatch(texts, LOWER_CASED)
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    all_starts = concat_ranges(words.first[:-1], shingle_counts)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for offset in range(0, len(all_starts), _SHINGLES_PER_STEP):
        starts = all_starts[offset : offset + _SHINGLES_PER_STEP]
        text_indices = words.owner[starts]
        shingles = words.joined(starts, shingle_sizes[text_indices])
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, itertools.repeat(SEED)), "<u8", len(starts)
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").astype(np.uint16)
        run_starts = np.flatnonzero(is_run_start(text_indices))
        # Sum four 16-bit counters per uint64; a chunk has too few shingles to overflow a counter.
        bit_counts[text_indices[run_starts]] += np.add.reduceat(
            bits.view(np.uint64).reshape(-1, 16), run_starts
        ).view(np.uint16)
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        ),
    )
