"""Select, rank and number rows without shuffling an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposurelink.sources.workspace import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lowest 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def create_empty_df(spark: SparkSession, columns: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer recognizes as empty."""
    return spark.createDataFrame([], columns).limit(0)


def with_column_computed_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    With a plain ``withColumn``, Spark inlines the expression into every downstream filter that references it.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to ``spark.sql.shuffle.partitions``, by hash of ``keys`` or round-robin if none are given.

    Spark sizes partitions by bytes, which yields too few tasks when each row is expensive to process.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, plus any ``extra_aggs`` computed over the group."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    grouped = df.groupBy(*keys).agg(latest_row, *extra_aggs)
    return grouped.select(
        *("_winner.*" if name == "_winner" else name for name in grouped.columns)
    )


def fingerprint(df: DataFrame) -> str:
    """Compute a checksum of all values in a single scan, independent of row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *(F.col(name).isNull() for name in df.columns))
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with their ``rank``. Each task prunes to ``k`` per key before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def collect_in_rank_order(*columns: str) -> Column:
    """Aggregate the output of ``top_k_per_group`` into one array of structs per key, sorted by rank."""
    return F.sort_array(F.collect_list(F.struct("rank", *columns)))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must not have ties.

    Rows are range-partitioned and numbered per partition; only the partition counts go through a global window.
    The partitions are materialized first, because a recomputed stage may sample different range boundaries.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    partitioned = materialize(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), "_place": local_index}
        )
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    partition_offsets = (
        partitioned.groupBy("_range").count().select("_range", offset.alias("_before"))
    )
    row_number = F.col("_before") + F.col("_place") + 1
    return partitioned.join(F.broadcast(partition_offsets), "_range").select(
        *df.columns, row_number.alias(output_col)
    )


def preview(df: DataFrame, key: str, count: int = 10) -> DataFrame:
    """Return the deduplicated rows for the ``count`` smallest keys.

    The keys are found by reading only the key column, without a shuffle, and are then pushed down as a
    scan filter. Each iteration finds at least one new key or stops, so there are at most ``count`` iterations.
    """
    key_values: list = []
    while len(key_values) < count:
        remaining = df.filter(
            F.col(key) > key_values[-1] if key_values else F.col(key).isNotNull()
        )
        page = remaining.select(key).orderBy(key).take(10 * count)
        if not page:
            break
        key_values += dict.fromkeys(row[0] for row in page)
    return df.filter(F.col(key).isin(key_values[:count])).distinct()
