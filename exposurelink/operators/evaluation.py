"""Evaluate predictions against manually labelled data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposurelink.functions.measures import safe_divide
from exposurelink.operators.news import Classifier, deduplicate_headlines
from exposurelink.operators.rows import latest
from exposurelink.vocabulary import MATCHED


def compute_binary_metrics(
    df: DataFrame, label: str, scorers: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Compute confusion counts, accuracy, precision and recall, with one row per 0/1 column in ``scorers``."""

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, weight)), F.lit(0))

    def build_confusion_counts(scorer: str) -> Column:
        predicted, actual = F.col(scorer), F.col(label)
        return F.struct(
            F.lit(scorer).alias("scorer"),
            count_where((predicted == 1) & (actual == 1)).alias("tp"),
            count_where((predicted == 1) & (actual == 0)).alias("fp"),
            count_where((predicted == 0) & (actual == 1)).alias("fn"),
            count_where((predicted == 0) & (actual == 0)).alias("tn"),
            count_where(predicted.isNull()).alias("unscored"),
        )

    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    metrics = {
        "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
    }
    return (
        df.agg(F.array(*map(build_confusion_counts, scorers)).alias("all"))
        .select(F.inline("all"))
        .withColumns(metrics)
    )


def compute_relevance_metrics(
    headlines: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Run ``compute_binary_metrics`` for each classifier on labelled headlines, scoring each distinct text once."""
    label = F.col("relevant")
    texts = (
        deduplicate_headlines(headlines.filter(label.isin(0, 1)), "relevant")
        .groupBy("headline")
        .agg(F.array(F.count_if(label == 0), F.count_if(label == 1)).alias("per_label"))
    )
    for name, classifier in classifiers.items():
        texts = classifier(texts).select(
            *texts.columns, F.col("is_relevant").alias(name)
        )
    labelled = texts.select(
        *classifiers, F.posexplode("per_label").alias("relevant", "headlines")
    )
    return compute_binary_metrics(
        labelled, "relevant", list(classifiers), F.col("headlines")
    )


def compute_asset_confusion_matrix(
    headlines: DataFrame, classifier: Classifier
) -> DataFrame:
    """Count headlines by labelled and predicted asset, with each count's share of the label and prediction totals."""
    labelled = headlines.filter(F.col("asset_label").isNotNull())
    headline_count = F.col("headline_count")

    def share_within(column: str) -> Column:
        return safe_divide(
            headline_count, F.sum(headline_count).over(Window.partitionBy(column))
        )

    return (
        classifier(labelled.select("headline_id", "headline", "asset_label"))
        .groupBy("asset_label", F.col("exposure_asset").alias("predicted"))
        .agg(F.count_distinct("headline_id").alias("headline_count"))
        .withColumn("share_of_label", share_within("asset_label"))
        .withColumn("share_of_predicted", share_within("predicted"))
    )


def compute_per_class_metrics(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """Compute precision and recall for each class that appears in the labels or predictions."""
    confusion_counts = df.groupBy(label, predicted).count()
    is_label = F.col(label) == F.col("class")
    is_predicted = F.col(predicted) == F.col("class")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        confusion_counts.withColumn(
            "class",
            F.explode(F.array_compact(F.array_distinct(F.array(label, predicted)))),
        )
        .groupBy("class")
        .agg(
            count_where(is_label).alias("label_count"),
            safe_divide(
                count_where(is_label & is_predicted), count_where(is_predicted)
            ).alias("precision"),
            safe_divide(
                count_where(is_label & is_predicted), count_where(is_label)
            ).alias("recall"),
        )
    )


def evaluate_resolutions(resolutions: DataFrame, labels: DataFrame) -> DataFrame:
    """Count confirmed, refuted and missed resolutions by status and score, using each pair's latest 0/1 label."""
    pair_keys = ["request_id", "company_id"]
    latest_labels = latest(
        labels.filter(F.col("same_entity").isin(0, 1)),
        pair_keys,
        ["labelled_at", "label_id"],
    )
    true_match_flags = latest_labels.groupBy("request_id").agg(
        (F.max("same_entity") == 1).alias("has_true_match")
    )
    confirmed = F.col("confirmed_count")
    refuted = F.col("refuted_count")
    return (
        resolutions.join(latest_labels, pair_keys, "left")
        .join(true_match_flags, "request_id", "left")
        .groupBy("status", "score")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(F.col("same_entity") == 1).alias("confirmed_count"),
            F.count_if(F.col("same_entity") == 0).alias("refuted_count"),
            F.count_if((F.col("status") != MATCHED) & F.col("has_true_match")).alias(
                "missed_count"
            ),
        )
        .withColumn("precision", safe_divide(confirmed, confirmed + refuted))
    )


def compute_search_recall(
    queries: DataFrame, key: str, exact: DataFrame, approximate: DataFrame
) -> DataFrame:
    """Compute per-query recall of approximate search against exact search, with the ranked company ids of both."""

    def collect_ranked_ids(hits: DataFrame, output_column: str) -> DataFrame:
        ranked = F.sort_array(F.collect_list(F.struct("rank", "company_id")))
        return hits.groupBy(key).agg(ranked["company_id"].alias(output_column))

    overlap_count = F.size(F.array_intersect("exact_ids", "approx_ids"))
    return (
        queries.select(key)
        .join(collect_ranked_ids(exact, "exact_ids"), key, "left")
        .join(collect_ranked_ids(approximate, "approx_ids"), key, "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("exact_ids", "approx_ids")}
        )
        .withColumn("recall", safe_divide(overlap_count, F.size("exact_ids")))
    )
