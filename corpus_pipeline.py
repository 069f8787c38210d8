"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of the corpus tables. All but the last preserve the columns of ``docs``, including extra columns of any
name. Nulls in any column, empty and very long texts, duplicate rows and empty tables are all supported; each stage
documents how it handles them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurelink.llm.corpus import ensure_min_partitions, read_table
from exposurelink.llm.decontamination import find_contamination
from exposurelink.llm.quality_classifier import fit_quality_model
from exposurelink.llm.queries import (
    QUALITY_HOLDOUT,
    pack_with_checksums,
    read_training_labels,
)
from exposurelink.llm.repeated_passages import remove_repeated_passages
from exposurelink.llm.simhash import drop_near_duplicates
from exposurelink.llm.text_statistics import with_statistics
from exposurelink.sources.store import generate_run_name
from exposurelink.sources.workspace import get_checkpoint_dir

# A passage counts as long once it reaches either threshold. A byte threshold alone is not enough, because
# 51 short words can take as few as 101 bytes.
PASSAGE_BYTES = 250
PASSAGE_WORDS = 51


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null texts count as empty; without labels, all rows are kept."""
    docs_with_stats = with_statistics(_nest_document(docs))
    model = fit_quality_model(
        docs_with_stats, read_training_labels(spark, sf_dir, "quality", QUALITY_HOLDOUT)
    )
    return (
        model.score(docs_with_stats)
        .filter(F.col("predicted") == 1)
        .select("document.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID in each SimHash group.

    Duplicate rows fall into the same group, as do all texts with no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur more than once, and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified texts. All other rows, including null and empty texts, are unchanged.
    """
    has_repeats = F.size("spans") > 0
    deduped = remove_repeated_passages(
        _nest_document(docs), PASSAGE_BYTES, whole_characters=True, words=PASSAGE_WORDS
    )
    deduped = deduped.filter(~has_repeats | (F.length("kept") > 0))
    text = F.col("kept").cast("string")
    updated = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    return deduped.select(
        F.when(has_repeats, updated).otherwise(F.col("document")).alias("document")
    ).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share an n-gram with a benchmark item. Texts with no words are always kept."""
    flagged = find_contamination(
        _nest_document(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~F.col("contaminated")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its token IDs and position.

    Every input row is packed; a null text yields only the end-of-document token.
    """
    return pack_with_checksums(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet in the shared directory."""
    run_dir = f"{get_checkpoint_dir(spark)}/corpus-{generate_run_name()}"
    docs = ensure_min_partitions(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``document``, so output columns cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
