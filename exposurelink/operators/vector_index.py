"""Inverted file (IVF) index that partitions company name embeddings into cells, trained by k-means on all of them.

The target cell size is fixed as the register grows, so the cells may not fit in one task's memory. They are therefore
stored as a table and grouped into regions. Only the region centroids are broadcast, and each vector is then compared
with the cells of its region. Queries probe many regions, so cell centroids are broadcast to them in bounded batches.
Builds, updates and searches all use the same stored centroids.
"""

import math
import warnings
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.binding import bind_once
from exposurelink.functions.vectors import is_valid_vector
from exposurelink.operators.joins import sample_for_skew, tiles
from exposurelink.operators.rows import create_empty_df, top_k_per_group
from exposurelink.operators.vector_math import (
    to_matrix,
    cell_sums,
    find_nearest_cells,
    nearest_probes,
    l2_normalize,
)
from exposurelink.sources.workspace import Temporary, materialize
from exposurelink.vocabulary import VECTOR_SIZE

VECTORS_PER_CELL = 128

# Target number of cells per region. The square root of the total cell count is used instead if it is larger.
CELLS_PER_REGION = 256

# Approximate size of the centroids broadcast in each probe pass.
CENTRE_BYTES_PER_PASS = 32 << 20

# K-means converges when an iteration reassigns at most this fraction of vectors; otherwise it warns after MAX_STEPS.
SETTLED_SHARE = 0.05
MAX_STEPS = 100

CELL_COLUMNS = "cell_id int, region int, centre array<double>, mean array<double>, size bigint, region_centre array<double>"

# A function applied to a batch of rows and the cells of their region.
CellTransform = Callable[[pa.Table, pa.Table], pa.Table]


class ConvergenceWarning(RuntimeWarning):
    """K-means did not converge within ``MAX_STEPS``. The index is usable, but search recall may be lower."""


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index of ``cells`` (``CELL_COLUMNS``) and ``vectors`` (``id, name, embedding, cell_id, distance``).

    A vector is assigned to the nearest ``centre`` in the region with the nearest ``region_centre``. ``mean`` is the
    mean of the cell's L2-normalized vectors at build time, and ``distance`` is the normalized vector's distance to it.
    """

    cells: DataFrame
    vectors: DataFrame
    vector_size: int = VECTOR_SIZE

    @cached_property
    def regions(self) -> pa.Table:
        """One row per ``region``, with its ``centre`` and number of ``cells``. Always under 50,000 rows."""
        grouped = self.cells.groupBy("region").agg(
            F.first("region_centre"), F.count("*")
        )
        return grouped.toDF("region", "centre", "cells").toArrow().sort_by("region")

    @property
    def cell_count(self) -> int:
        """The total number of cells across all regions."""
        return sum(self.regions["cells"].to_pylist())

    def probe(self, queries: DataFrame, region_count: int, count: int) -> Temporary:
        """For each ``(query, embedding)``, add the ``count`` nearest ``cell_ids`` from its nearest regions.

        ``home`` is the nearest of these cells. Queries are not shuffled and keep only their top cells between passes.
        """
        empty_arrays = {
            "cell_ids": F.array().cast("array<int>"),
            "remoteness": F.array().cast("array<double>"),
        }
        probed = queries.withColumns(empty_arrays)
        schema = probed.schema.toNullable().toDDL()
        transform = partial(
            nearest_probes, regions=self.regions, region_count=region_count, count=count
        )
        pass_count = math.ceil(
            8 * self.vector_size * self.cell_count / CENTRE_BYTES_PER_PASS
        )
        for pass_index in range(pass_count):
            cells = (
                self.cells.filter(F.col("region") % pass_count == pass_index)
                .select("cell_id", "region", "centre")
                .toArrow()
            )
            if cells.num_rows:
                probed = _apply_with_cells(
                    materialize(probed) if pass_index else probed,
                    cells,
                    transform,
                    schema,
                )
        nearest_cell = F.array_min(F.arrays_zip("remoteness", "cell_ids"))["cell_ids"]
        return Temporary(probed.withColumn("home", nearest_cell).drop("remoteness"))

    def meet_cells(
        self, rows: DataFrame, transform: CellTransform, schema: str
    ) -> DataFrame:
        """Apply ``transform`` to the rows and the cells of their nearest region. Each ``embedding`` must be valid."""
        if not self.regions.num_rows:
            return create_empty_df(rows.sparkSession, schema)
        if (
            self.regions.num_rows == 1
            and self.regions["cells"][0].as_py() <= CELLS_PER_REGION
        ):
            return _apply_with_cells(rows, self.cells.toArrow(), transform, schema)
        sample = _assign_regions(sample_for_skew(rows), self.regions)
        return _apply_with_cells(
            _assign_regions(rows, self.regions), self.cells, transform, schema, sample
        )

    def place(self, rows: DataFrame) -> DataFrame:
        """Assign each row a ``cell_id`` and ``distance``. Requires a valid ``embedding`` and an index with cells."""
        columns = rows.columns

        def assign_cells(batch: pa.Table, cells: pa.Table) -> pa.Table:
            unit_vectors = l2_normalize(to_matrix(batch["embedding"]))
            nearest = find_nearest_cells(unit_vectors, to_matrix(cells["centre"]))[:, 0]
            distance = pa.array(
                np.linalg.norm(unit_vectors - to_matrix(cells["mean"])[nearest], axis=1)
            )
            assigned = batch.select(columns).append_column(
                "cell_id", cells["cell_id"].take(nearest)
            )
            return assigned.append_column("distance", distance)

        return self.meet_cells(
            rows,
            assign_cells,
            f"{rows.schema.toNullable().toDDL()}, cell_id int, distance double",
        )


def build_index(
    companies: DataFrame, cell_count: int | None = None, vector_size: int = VECTOR_SIZE
) -> VectorIndex:
    """Index companies with a valid vector in at most ``cell_count`` cells (default: one per ``VECTORS_PER_CELL``)."""
    if cell_count is not None and not 1 <= cell_count < 2**31:
        raise ValueError(f"cell_count must be a positive int, not {cell_count}")
    spark = companies.sparkSession
    vectors = materialize(filter_indexable_companies(companies, vector_size))
    vector_count = vectors.count()
    cell_count = cell_count or math.ceil(vector_count / VECTORS_PER_CELL)
    if not vector_count:
        cells = create_empty_df(spark, CELL_COLUMNS)
    elif cell_count <= CELLS_PER_REGION:
        cells = spark.createDataFrame(
            _train_single_level(vectors, vector_count, cell_count, vector_size)
        )
        cells = cells.withColumn(
            "region_centre", F.array_repeat(F.lit(0.0), vector_size)
        )
    else:
        cells = _train_two_levels(vectors, vector_count, cell_count, vector_size)
    index = VectorIndex(cells, vectors, vector_size)
    return replace(index, vectors=index.place(vectors))


def update_index(index: VectorIndex, companies: DataFrame) -> VectorIndex:
    """Sync the index to contain only these companies, without retraining. The index must have at least one cell.

    A company whose vector is unchanged keeps its cell, and new duplicates of that vector are assigned the same cell.
    """
    vector_hash = F.xxhash64("embedding").alias("vector_hash")
    assignments = index.vectors.select("id", vector_hash, "cell_id", "distance")
    indexable = filter_indexable_companies(companies, index.vector_size)
    joined = materialize(
        indexable.select("*", vector_hash)
        .join(assignments, ["id", "vector_hash"], "left")
        .drop("vector_hash")
    )

    is_new = F.col("cell_id").isNull()
    vectors = joined.filter(~is_new).unionByName(
        materialize(index.place(joined.filter(is_new).select(*indexable.columns)))
    )
    cell_sizes = vectors.groupBy("cell_id").agg(F.count("*").alias("size"))
    cells = (
        index.cells.drop("size").join(cell_sizes, "cell_id", "left").fillna(0, ["size"])
    )
    return VectorIndex(cells.select(*index.cells.columns), vectors, index.vector_size)


def filter_indexable_companies(companies: DataFrame, vector_size: int) -> DataFrame:
    """Return the ``id``, ``name`` and ``embedding`` of companies with a valid vector."""
    return companies.filter(is_valid_vector("embedding", vector_size)).select(
        "id", "name", "embedding"
    )


def _train_single_level(
    vectors: DataFrame, vector_count: int, count: int, vector_size: int
) -> pa.Table:
    """Train at most ``count`` cells in one region. Seeds are deduplicated so a repeated vector seeds only one cell."""
    seeds = materialize(
        vectors.select("embedding")
        .distinct()
        .orderBy(F.xxhash64("embedding"))
        .limit(count)
    )
    cells = _seeds_to_cells(seeds.withColumn("region", F.lit(0)), F.lit(0)).toArrow()
    cells = cells.set_column(0, "cell_id", pa.array(range(cells.num_rows), pa.int32()))
    return _run_kmeans(
        vectors.select("id", "embedding"), vector_count, cells, vector_size
    ).drop_columns("moved")


def _train_two_levels(
    vectors: DataFrame, vector_count: int, cell_count: int, vector_size: int
) -> DataFrame:
    """Train the regions, then the cells within each, allocating cells in proportion to region size."""
    region_count = min(math.ceil(cell_count / CELLS_PER_REGION), math.isqrt(cell_count))
    coarse_clusters = _train_single_level(
        vectors, vector_count, region_count, vector_size
    ).sort_by("cell_id")
    cell_quotas = 1 + (
        coarse_clusters["size"].to_numpy()
        / vector_count
        * (cell_count - coarse_clusters.num_rows)
    ).astype(np.int64)
    regions = pa.table(
        {
            "region": coarse_clusters["cell_id"],
            "centre": coarse_clusters["centre"],
            "share": cell_quotas,
            "end": np.cumsum(cell_quotas),
        }
    )
    region_lookup = F.broadcast(
        vectors.sparkSession.createDataFrame(regions).withColumnRenamed(
            "centre", "region_centre"
        )
    )

    assigned = Temporary(_assign_regions(vectors.select("id", "embedding"), regions))
    distinct_vectors = assigned.rows.select("region", "embedding").distinct()
    seeds = top_k_per_group(
        distinct_vectors, ["region"], [F.xxhash64("embedding")], int(cell_quotas.max())
    ).join(region_lookup, "region")
    seeds = materialize(
        _seeds_to_cells(
            seeds.filter(F.col("rank") <= F.col("share")), F.col("end") - F.col("rank")
        )
    )
    cells = _run_kmeans(assigned.rows, vector_count, seeds, vector_size).drop("moved")
    assigned.release()
    return materialize(
        cells.join(region_lookup, "region").select(*cells.columns, "region_centre")
    )


def _seeds_to_cells(seeds: DataFrame, cell_id: Column) -> DataFrame:
    l2_norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    unit_vector = bind_once(
        l2_norm, lambda norm: F.transform("embedding", lambda x: x / norm)
    )
    return seeds.select(cell_id.cast("int"), "region", unit_vector, unit_vector).toDF(
        "cell_id", "region", "centre", "mean"
    )


def _run_kmeans(
    vectors: DataFrame, vector_count: int, cells: pa.Table | DataFrame, vector_size: int
) -> pa.Table | DataFrame:
    """Run k-means until at most ``SETTLED_SHARE`` of the vectors are reassigned, or warn after ``MAX_STEPS``."""
    schema = "cell_id int, region int, centre array<double>, total array<double>, size bigint, moved bigint"
    mean = F.expr(
        f"array({', '.join(f'sum(total[{dim}]) / sum(size)' for dim in range(vector_size))}) AS mean"
    )
    count_aggs = [F.sum(name).alias(name) for name in ("size", "moved")]
    for iteration in range(MAX_STEPS):
        updated_cells = (
            _apply_with_cells(vectors, cells, cell_sums, schema)
            .groupBy("cell_id", "region", "centre")
            .agg(mean, *count_aggs)
        )
        if isinstance(cells, pa.Table):
            cells = updated_cells.toArrow()
            reassigned_count = cells["moved"].to_numpy().sum()
        else:
            cells = materialize(updated_cells)
            reassigned_count = cells.agg(F.sum("moved")).first()[0]
        if iteration and reassigned_count <= SETTLED_SHARE * vector_count:
            return cells
    warnings.warn(
        f"{reassigned_count} of {vector_count} vectors still changed their cell in step {MAX_STEPS}",
        ConvergenceWarning,
        stacklevel=2,
    )
    return cells


def _apply_with_cells(
    rows: DataFrame,
    cells: pa.Table | DataFrame,
    transform: CellTransform,
    schema: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform``, broadcasting ``cells`` if it is an Arrow table and otherwise cogrouping by ``region``.

    Pass ``sample`` in place of ``sample_for_skew(rows)`` when it is cheaper to obtain than computing ``rows``.
    """
    if isinstance(cells, pa.Table):
        broadcast_cells = rows.sparkSession.sparkContext.broadcast(
            cells.sort_by(cells.column_names[0])
        )
        return rows.mapInArrow(
            lambda batches: (
                part
                for batch in batches
                for part in transform(
                    pa.table(batch), broadcast_cells.value
                ).to_batches()
            ),
            schema,
        )

    def transform_if_nonempty(batch: pa.Table, region_cells: pa.Table) -> pa.Table:
        return (
            transform(batch, region_cells.sort_by("cell_id"))
            if batch.num_rows
            else pa.table({})
        )

    # Split only the rows of a skewed region, because each tile needs all of the region's cells.
    samples = sample_for_skew(rows) if sample is None else sample, cells.limit(0)
    cells = cells.select("cell_id", "region", "centre", "mean")
    rows, cells, keys = tiles(
        rows, cells, "region", (rows.columns[0], "cell_id"), samples, 50_000
    )
    return (
        rows.groupBy(*keys)
        .cogroup(cells.groupBy(*keys))
        .applyInArrow(transform_if_nonempty, schema)
    )


def _assign_regions(rows: DataFrame, regions: pa.Table) -> DataFrame:
    """Add the ``region`` whose centroid is nearest to each row's ``embedding``."""

    def assign_nearest_region(batch: pa.Table, centroids: pa.Table) -> pa.Table:
        nearest = find_nearest_cells(
            l2_normalize(to_matrix(batch["embedding"])), to_matrix(centroids["centre"])
        )[:, 0]
        return batch.append_column("region", centroids["region"].take(nearest))

    return _apply_with_cells(
        rows,
        regions,
        assign_nearest_region,
        f"{rows.schema.toNullable().toDDL()}, region int",
    )
