"""Equi-joins that handle skewed join keys.

Hot keys are detected by sampling. The sample only affects how a key's rows are distributed across tasks,
never the join result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from exposurelink.operators.rows import repartition_for_parallelism
from exposurelink.sources.workspace import materialize

SAMPLE_FRACTION = 0.01

# Target rows per salt bucket of a hot key. The bucket count is capped at the parallelism a cluster can use.
ROWS_PER_PART = 20_000
MAX_PARTS = 16_384

# A tile's cost is the product of its two row counts, so each side is smaller than a regular salt bucket.
ROWS_PER_TILE_SIDE = 2500

# Limits the size of the broadcast hot key list. Any key beyond the limit has less than 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000

BROADCAST_BYTES = 64 * 1024 * 1024

# Skip salting when Spark estimates the input at this size or less, since a single task can easily handle it.
UNSALTED_BYTES = 8 * 1024 * 1024


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample the rows for hot key detection."""
    return rows.sample(SAMPLE_FRACTION, seed=0)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is at most ``BROADCAST_BYTES``. Scans the input, so materialize it first."""
    size_bytes = rows.agg(
        F.sum(sum(map(_estimate_byte_size, rows.schema), F.lit(8)))
    ).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    spread_by: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``rows``, which may be skewed, to a ``table`` with few rows per key.

    Rows with a hot key are salted by the hash of ``spread_by``, and only the ``table`` rows for hot keys are
    replicated. ``sample_from`` is an optional DataFrame with about the same keys as ``rows`` that is cheaper to scan.
    """
    source = rows if sample_from is None else sample_from
    is_small = (
        int(str(source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= UNSALTED_BYTES
    )
    hot_keys = (
        None
        if is_small
        else _find_hot_keys(on, [sample_for_skew(source)], ROWS_PER_PART)
    )
    if hot_keys is None:
        return rows.join(table, on, how)
    rows = _with_salt_counts(rows, on, hot_keys).select(
        *rows.columns, _assign_salt(spread_by, 0)
    )
    table = _with_salt_counts(table, on, hot_keys).select(
        *table.columns, _explode_salts(0)
    )
    return rows.join(table, [on, "_part0"], how).drop("_part0")


class DimensionTable:
    """A derived table that is usually small. It is materialized and sized once, then reused across joins."""

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows)
        self.is_small = fits_broadcast(self.rows)

    def join(
        self, facts: DataFrame, on: str, spread_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to this table, broadcasting it if it is small enough and using ``salted_join`` otherwise."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), on, how)
        return salted_join(facts, self.rows, on, spread_by, how)


def tiles(
    left: DataFrame,
    right: DataFrame,
    on: str,
    spread_by: tuple[str, str],
    samples: tuple[DataFrame, DataFrame] | None = None,
    rows_per_side: int | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt and repartition two DataFrames that may both be skewed, and return them with the join or cogroup keys.

    Each hot key is split into tiles of bounded size, and every left/right pair of its rows lands in exactly one tile.
    ``spread_by`` names an ID column for each side. Pass ``samples`` if there is a cheaper way to get each side's
    ``sample_for_skew`` than computing the side in full.
    """
    hot_keys = _find_hot_keys(
        on,
        samples or (sample_for_skew(left), sample_for_skew(right)),
        rows_per_side or ROWS_PER_TILE_SIDE,
    )
    join_keys = [on]
    if hot_keys is not None:
        left = _with_salt_counts(left, on, hot_keys).select(
            *left.columns, _assign_salt(spread_by[:1], 0), _explode_salts(1)
        )
        right = _with_salt_counts(right, on, hot_keys).select(
            *right.columns, _explode_salts(0), _assign_salt(spread_by[1:], 1)
        )
        join_keys += ["_part0", "_part1"]
    return (
        repartition_for_parallelism(left, *join_keys),
        repartition_for_parallelism(right, *join_keys),
        join_keys,
    )


class PrepartitionedTable:
    """A reusable right side for ``tiles`` that is partitioned, sorted and materialized once.

    ``sample`` is the table's ``sample_for_skew``. The table is reshuffled only if the left side has its own hot keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: str,
        spread_by: str,
        sample: DataFrame,
        rows_per_side: int,
    ):
        self._on = on
        self._spread_by = spread_by
        self._rows_per_side = rows_per_side
        self._hot = _find_hot_keys(on, [sample], rows_per_side)
        partitioned = repartition_for_parallelism(
            self._with_home(rows, _assign_salt([spread_by], 0)), "_home"
        )
        self._rows = materialize(
            partitioned.sortWithinPartitions("_home"), keep_layout=True
        )

    def tiles(
        self, left: DataFrame, spread_by: str, sample: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both sides and their join or cogroup keys. ``sample`` defaults to ``sample_for_skew(left)``."""
        sample = sample_for_skew(left) if sample is None else sample
        left, sample = (
            self._with_home(rows, _explode_salts(0)) for rows in (left, sample)
        )
        samples = sample, self._rows.limit(0)
        return tiles(
            left,
            self._rows,
            "_home",
            (spread_by, self._spread_by),
            samples,
            self._rows_per_side,
        )

    def _with_home(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            return rows.withColumn("_home", F.col(self._on))
        salted = _with_salt_counts(rows, self._on, self._hot).select(
            *rows.columns, salt
        )
        return salted.select(*rows.columns, F.struct(self._on, "_part0").alias("_home"))


def _estimate_byte_size(field: StructField) -> Column:
    """Estimate the in-memory size of the field's value in each row, in bytes."""
    if isinstance(field.dataType, NumericType):
        return F.lit(8)
    text = (
        F.col(field.name)
        if isinstance(field.dataType, StringType)
        else F.to_json(F.struct(field.name))
    )
    return 8 + F.coalesce(F.octet_length(text), F.lit(0))


def _find_hot_keys(
    on: str, samples: Sequence[DataFrame], rows_per_bucket: int
) -> DataFrame | None:
    """Return each hot key's hash and its salt bucket count per side, or None if there are no hot keys."""
    tagged_samples = [
        sample.select(F.xxhash64(on).alias("_key_hash"), F.lit(side).alias("side"))
        for side, sample in enumerate(samples)
    ]
    salt_counts = [
        F.ceil(F.count_if(F.col("side") == side) / (SAMPLE_FRACTION * rows_per_bucket))
        for side in range(len(samples))
    ]
    hot_keys = (
        reduce(lambda acc, df: acc.union(df), tagged_samples)
        .groupBy("_key_hash")
        .agg(F.array(*salt_counts).alias("_parts"))
        .filter(F.array_max("_parts") > 1)
        .orderBy(F.array_max("_parts").desc())
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return (
        samples[0].sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None
    )


def _with_salt_counts(rows: DataFrame, on: str, hot_keys: DataFrame) -> DataFrame:
    return rows.join(
        F.broadcast(hot_keys), F.xxhash64(on) == F.col("_key_hash"), "left"
    )


def _salt_count(side: int) -> Column:
    return F.least(F.greatest(F.col("_parts")[side], F.lit(1)), F.lit(MAX_PARTS))


def _assign_salt(spread_by: Sequence[str], side: int) -> Column:
    return F.pmod(F.xxhash64(*spread_by), _salt_count(side)).alias(f"_part{side}")


def _explode_salts(side: int) -> Column:
    return F.explode(F.sequence(F.lit(0), _salt_count(side) - 1)).alias(f"_part{side}")
