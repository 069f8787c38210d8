"""Corpus table readers and column expressions shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurelink.sources.datasets import dataset_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(dataset_path(data_dir, name))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are fewer input files than that. Otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a 16-byte key that tolerates null or reused IDs. Duplicate rows share a key."""
    hash_input = F.concat(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
        F.lit(":"),
        text_or_empty(),
    )
    return F.unhex(F.substring(F.sha2(hash_input, 256), 1, 32))


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row per document labeled 0 or 1 in ``label_col``. Conflicts resolve to 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )


def with_prediction(df: DataFrame, score: Column) -> DataFrame:
    """Add the probability as ``score`` and a ``predicted`` label: 1 if the score is at least 0.5, otherwise 0."""
    return df.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
