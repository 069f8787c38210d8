"""Predefined queries over a directory of corpus tables. Each takes ``(spark, data_dir)`` and covers every document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposurelink.llm.corpus import (
    in_fold,
    get_binary_labels,
    ensure_min_partitions,
    read_table,
    get_tokenizer_path,
    text_or_empty,
)
from exposurelink.llm.decontamination import find_contamination
from exposurelink.llm.language_model import Vocabulary, fit_language_model
from exposurelink.llm.packing import pack_documents
from exposurelink.llm.quality_classifier import fit_quality_model
from exposurelink.llm.quality_rules import (
    apply_levels,
    certify_levels,
    compute_text_metrics,
)
from exposurelink.llm.repeated_passages import remove_repeated_passages
from exposurelink.llm.sharding import assign_shards
from exposurelink.llm.simhash import near_duplicate_groups
from exposurelink.llm.text_statistics import with_statistics
from exposurelink.llm.toxicity import fit_toxicity
from exposurelink.sources.workspace import materialize

PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 1
SCORING_VOCABULARY = "piece_bpe_32k.model"
SHARDS = 64

# (held-out fold, number of folds) for each model.
QUALITY_HOLDOUT = (1, 3)
TOXICITY_HOLDOUT = (0, 5)
LANGUAGE_MODEL_HOLDOUT = (0, 10)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 4,096-token training sequences and a checksum of its token ids."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules at the level certified for its language."""
    metrics_df = materialize(
        compute_text_metrics(_read_documents(spark, data_dir), stratum="lang")
    )
    levels = certify_levels(
        metrics_df, get_binary_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_levels(metrics_df, levels).select(
        "doc_id", *metric_columns, "base_failed", "kept", "level"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a fifth of the labels from training."""
    documents = _read_documents(spark, data_dir)
    model = fit_toxicity(
        documents, read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    )
    return model.score(documents).select(
        "doc_id", _is_held_out(TOXICITY_HOLDOUT), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a subword model and a word baseline, trained on a 90% split."""
    documents = _read_documents(spark, data_dir)
    vocabulary = Vocabulary.load(get_tokenizer_path(SCORING_VOCABULARY))
    model = fit_language_model(
        documents.filter(~in_fold(*LANGUAGE_MODEL_HOLDOUT)), vocabulary
    )
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        _is_held_out(LANGUAGE_MODEL_HOLDOUT),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matched items."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 64 shards by ``doc_id``, or by text if the id is null."""
    shard_key = F.coalesce(F.col("doc_id").cast("string"), "text")
    return assign_shards(
        read_table(spark, data_dir, "documents"), shard_key, range(SHARDS)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, holding out a third of the labels from training."""
    features_df = materialize(
        with_statistics(_read_documents(spark, data_dir)).select("doc_id", "statistics")
    )
    model = fit_quality_model(
        features_df, read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT)
    )
    return model.score(features_df).select(
        "doc_id", _is_held_out(QUALITY_HOLDOUT), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte passages and return per-document removal counts and a digest of the remaining bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents with the default tokenizer and add a CRC-32 checksum of each piece's ``ids``."""
    pieces = pack_documents(documents, get_tokenizer_path(PACKING_TOKENIZER), END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, holdout: tuple[int, int]
) -> DataFrame:
    """Read the known labels in ``label_column``, excluding the held-out fold."""
    return get_binary_labels(
        read_table(spark, data_dir, "labels").filter(~in_fold(*holdout)), label_column
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def _is_held_out(holdout: tuple[int, int]) -> Column:
    return in_fold(*holdout).alias("held_out")
