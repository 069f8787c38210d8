"""A toxicity classifier: gradient-boosted trees over dense features, calibrated by isotonic regression.

Labelled examples are split into stratified folds. The lexicon used for scoring is fitted on all folds. To prevent
target leakage, each fold's features are computed with a lexicon fitted on the other folds. The trees are trained on
every fold except the first, which is held out for calibration.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposurelink.llm.batches import split_batches, is_run_start, with_text_columns
from exposurelink.llm.corpus import text_or_empty, with_prediction
from exposurelink.llm.toxicity_features import Terms, extract_toxicity_features
from exposurelink.operators.rows import repartition_for_parallelism, top_k_per_group
from exposurelink.sources.workspace import materialize

FOLDS = 5

# A lexicon term must reach this likelihood-ratio statistic, and most texts containing it must be toxic.
MIN_EVIDENCE = 10.0
MIN_TOXIC_SHARE = 0.6

_EXAMPLES_PER_TASK = 10_000

# Calibration steps that match to this many decimal places differ only by rounding error.
_STEP_DECIMALS = 9


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, GBT model and calibrator, or only the base rate ``toxic_share`` if labels were insufficient."""

    toxic_share: float
    lexicon: pa.Table | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (the probability that the whole text is toxic) and ``predicted`` without a shuffle.

        The score depends only on the text. Null and empty texts are also scored, and a score of exactly 0.5
        predicts 1. Each input row produces one output row, and existing columns with these names are replaced.
        """
        documents = documents.drop("score", "predicted")
        if self.trees is None:
            return with_prediction(documents, F.lit(self.toxic_share))
        features_df = _with_features(
            documents.select(F.struct("*").alias("row"), "text"), self.lexicon
        )
        scored = self.calibration.transform(_with_raw_score(features_df, self.trees))
        return with_prediction(scored.select("row.*", "score"), F.col("score"))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    lexicon_size: int = 1000,
    trees: int = 12,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose ``doc_id`` has a ``label`` (1 for toxic).

    Labels are downsampled to ``max_examples`` by id hash. The lexicon keeps the top ``lexicon_size`` terms by
    likelihood-ratio statistic. Documents are deduplicated by id, keeping the text that sorts first. If either class
    has fewer than two examples, every text is scored with the toxic base rate, or 0 if there are no examples.
    """
    examples = _sample_training_examples(documents, labels, max_examples)
    class_counts = np.zeros((FOLDS, 2), np.int64)
    for fold, label, count in examples.groupBy("fold", "label").count().collect():
        class_counts[fold, label] = count
    toxic_share = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
    if not class_counts[1].all():
        return ToxicityModel(toxic_share)

    *out_of_fold_lexicons, lexicon = _fit_lexicons(examples, class_counts, lexicon_size)
    features_df = materialize(_out_of_fold_features(examples, out_of_fold_lexicons))
    features_df = features_df.coalesce(
        int(class_counts.sum()) // _EXAMPLES_PER_TASK + 1
    )
    # Smaller leaves would overfit the few toxic examples that no feature explains.
    min_leaf_size = max(1, round(0.6 * math.sqrt(class_counts.sum())))
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.15,
        minInstancesPerNode=min_leaf_size,
        maxBins=64,
        seed=0,
    )
    gbt_model = gbt.fit(features_df.filter(F.col("fold") > 0))
    calibration = fit_calibration(
        _with_raw_score(features_df.filter(F.col("fold") == 0), gbt_model),
        *class_counts[0].tolist(),
    )
    return ToxicityModel(toxic_share, lexicon, gbt_model, calibration)


def fit_calibration(
    raw_scores: DataFrame, clean: int, toxic: int
) -> IsotonicRegressionModel:
    """Fit a calibration curve that maps the raw score ``vote``, between 0 and 1, to ``score``.

    ``raw_scores`` must also have a ``label`` column; ``clean`` and ``toxic`` are its class counts.

    Standard isotonic regression produces a few flat steps, which lose the ranking of the raw scores. Each step is
    therefore collapsed to a point at its mean raw score (Oron and Flournoy, "Centered Isotonic Regression", 2017).
    Labels are smoothed with Laplace's rule of succession to avoid probabilities of exactly 0 or 1.
    """
    isotonic = IsotonicRegression(
        featuresCol="vote", labelCol="target", predictionCol="score"
    )
    target = F.when(F.col("label") == 1, (toxic + 1) / (toxic + 2)).otherwise(
        1 / (clean + 2)
    )
    raw_scores = raw_scores.select("vote", target.alias("target"))
    steps = (
        isotonic.fit(raw_scores)
        .transform(raw_scores)
        .groupBy(F.round("score", _STEP_DECIMALS).alias("target"))
    )
    endpoints = raw_scores.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS target", "double(id) AS vote"
    )
    return isotonic.fit(steps.agg(F.avg("vote").alias("vote")).union(endpoints))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample at most ``limit`` labelled texts and assign ``fold`` round-robin within each ``label``."""
    sample_order = (F.xxhash64("doc_id"), "doc_id")
    prefiltered = labels.filter(
        F.pmod(F.xxhash64("doc_id"), max(labels.count(), 1)) < 2 * limit
    )
    sampled = prefiltered.orderBy(*sample_order).limit(limit)
    sampled = sampled.withColumn(
        "fold",
        (F.row_number().over(Window.partitionBy("label").orderBy(*sample_order)) - 1)
        % FOLDS,
    )
    labelled = documents.select("doc_id", _valid_utf8_text().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return materialize(
        repartition_for_parallelism(labelled, "doc_id")
        .groupBy("doc_id", "label", "fold")
        .agg(F.min("text").alias("text"))
    )


def _fit_lexicons(
    examples: DataFrame, class_counts: np.ndarray, lexicon_size: int
) -> list[pa.Table]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all folds."""
    count_cols = [f"n{index}" for index in range(2 * FOLDS)]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            terms = Terms(batch["text"])
            col_indices = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            for form in (terms.plain, terms.stems):
                encoded = form.fill_null("").dictionary_encode()
                term_text_keys = np.sort(
                    terms.each_word(encoded.indices).astype(np.int64) * len(batch)
                    + terms.words.owner
                )
                term_indices, text_indices = np.divmod(
                    term_text_keys[is_run_start(term_text_keys)], len(batch)
                )
                counts = np.zeros((len(count_cols), len(encoded.dictionary)), np.int32)
                np.add.at(counts, (col_indices[text_indices], term_indices), 1)
                yield pa.record_batch(
                    [encoded.dictionary.cast(pa.string()), *counts],
                    ["term", *count_cols],
                )

    def score_excluding_fold(fold: int) -> Column:
        train_folds = [other for other in range(FOLDS) if other != fold]
        clean, toxic = (
            sum(F.col(count_cols[2 * other + label]) for other in train_folds)
            for label in (0, 1)
        )
        toxic_share = float(
            class_counts[train_folds, 1].sum() / class_counts[train_folds].sum()
        )
        return F.struct(
            F.lit(fold).alias("without"),
            _likelihood_ratio(toxic, clean, toxic_share).alias("evidence"),
        )

    counts = examples.mapInArrow(
        count_terms,
        ", ".join(["term string", *(f"{col_name} int" for col_name in count_cols)]),
    )
    counts = (
        counts.filter(F.col("term") != "")
        .groupBy("term")
        .agg(*(F.sum(col_name).alias(col_name) for col_name in count_cols))
    )
    candidate_terms = counts.filter(sum(map(F.col, count_cols[1::2])) > 1)
    scored_terms = candidate_terms.select(
        "term", F.inline(F.array(*map(score_excluding_fold, range(FOLDS + 1))))
    )
    significant_terms = scored_terms.filter(F.col("evidence") >= MIN_EVIDENCE)
    top_terms = top_k_per_group(
        significant_terms, ["without"], [F.desc("evidence"), "term"], lexicon_size
    ).toArrow()
    return [
        top_terms.filter(pc.field("without") == fold).select(["term", "evidence"])
        for fold in range(FOLDS + 1)
    ]


def _likelihood_ratio(toxic: Column, clean: Column, toxic_share: float) -> Column:
    """Compute a term's likelihood-ratio statistic (G-test) against the base rate ``toxic_share``.

    The result is null unless the term's toxic rate exceeds both the base rate and ``MIN_TOXIC_SHARE``.
    """
    total = toxic + clean
    clean_contribution = F.when(
        clean > 0, clean * F.log(clean / (total * (1 - toxic_share)))
    ).otherwise(0.0)
    statistic = 2 * (toxic * F.log(toxic / (total * toxic_share)) + clean_contribution)
    return F.when(toxic > total * max(MIN_TOXIC_SHARE, toxic_share), statistic)


def _out_of_fold_features(examples: DataFrame, lexicons: list[pa.Table]) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(lexicons):
                for fold_batch in split_batches(
                    [batch.filter(pc.equal(batch["fold"], fold))], "text"
                ):
                    features = extract_toxicity_features(fold_batch["text"], lexicon)
                    yield fold_batch.select(["fold", "label"]).append_column(
                        "features", features
                    )

    features_df = examples.mapInArrow(
        extract_features, "fold int, label int, features array<double>"
    )
    return features_df.withColumn("features", array_to_vector("features"))


def _with_features(df: DataFrame, lexicon: pa.Table) -> DataFrame:
    features_df = with_text_columns(
        df,
        "features array<double>",
        lambda texts: (extract_toxicity_features(texts, lexicon),),
        _valid_utf8_text(),
    )
    return features_df.withColumn("features", array_to_vector("features"))


def _with_raw_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn("vote", vector_to_array("probability")[1])


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())
