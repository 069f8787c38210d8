"""Data profiling for the raw news feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_scoring_volume(headlines: DataFrame) -> DataFrame:
    """Count rows and estimate distinct texts per received date, plus a grand total row with a null date."""
    # Hash the text first because the sketch ignores empty strings.
    text_hash = F.when(F.col("headline").isNotNull(), F.xxhash64("headline"))
    daily_stats = headlines.groupBy(
        F.to_date("received_at").alias("received_date")
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(text_hash, SKETCH_BITS).alias("sketch"),
    )
    return daily_stats.rollup("received_date").agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_texts"),
    )


def find_frequent_texts(headlines: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the texts that account for at least ``min_share`` of non-null headlines.

    With map-side partial aggregation, even a heavily repeated text shuffles only one row per task.
    """
    total = headlines.agg(F.count("headline")).scalar()
    counts = (
        headlines.select("headline")
        .dropna()
        .groupBy("headline")
        .agg(F.count("*").alias("estimated_count"))
    )
    return counts.filter(F.col("estimated_count") >= min_share * total)
