"""Tests for the trained models: accuracy on held-out labels, persistence and reuse."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from exposurelink.jobs import learning as jobs
from exposurelink.operators.learning import (
    LearnedClassifier,
    build_match_examples,
    predict_match,
    train_text_model,
)
from exposurelink.plans import learning
from exposurelink.sources.datasets import (
    read_dataset,
    read_datasets,
    create_scratch_store,
)
from exposurelink.sources.models import load_model
from tests.helpers import assert_rows_equal, at, make_df, publish, collect_sorted_rows

BEFORE_ALL_LABELS = date(2020, 1, 1)

TRAINING_ROWS = [
    (headline_id, f"{text} {suffix}", relevant, asset, "wire", None, at(1))
    for headline_id, (suffix, (text, relevant, asset)) in enumerate(
        (suffix, example)
        for suffix in ("today", "again", "at last")
        for example in [
            ("Crude climbs", 1, "Oil"),
            ("Frankfurt slides", 1, "DAX"),
            ("Cake wins", 0, None),
        ]
    )
]


def held_out_accuracy(predictions, labels, join_key, prediction_col, label_col):
    test_df = predictions.filter("split = 'test'").join(
        labels.select(join_key, label_col).distinct(), join_key
    )
    return test_df.agg(
        F.avg(F.col(prediction_col).eqNullSafe(F.col(label_col)).cast("int"))
    ).first()[0]


def test_relevance_accuracy_on_held_out_headlines(spark, sample_dir):
    predictions = learning.learned_relevance(spark, sample_dir)
    headlines = read_dataset(spark, sample_dir, "news_headlines")
    assert (
        held_out_accuracy(
            predictions, headlines, "headline_id", "is_relevant", "relevant"
        )
        >= 0.93
    )
    scored = collect_sorted_rows(
        predictions.join(headlines.distinct(), "headline_id", "full"),
        "headline",
        "probability",
    )
    assert all(
        probability is None if text is None else 0 <= probability <= 1
        for text, probability in scored
    )
    assert len(set(scored)) == len(dict(scored))


@pytest.mark.parametrize(
    ("scale", "least_accuracy"), [("sf0.01", 0.72), ("sf0.1", 0.82)]
)
def test_asset_accuracy_on_held_out_headlines(spark, data_root, scale, least_accuracy):
    data_dir = str(data_root / scale)
    predictions = learning.learned_asset_class(spark, data_dir)
    headlines = read_dataset(spark, data_dir, "news_headlines")
    assert (
        held_out_accuracy(
            predictions, headlines, "headline_id", "exposure_asset", "asset_label"
        )
        >= least_accuracy
    )


def test_matcher_accuracy_on_held_out_pairs(spark, sample_dir):
    predictions = learning.learned_entity_matcher(spark, sample_dir)
    labels = read_dataset(spark, sample_dir, "match_labels")
    assert (
        held_out_accuracy(predictions, labels, "label_id", "is_match", "same_entity")
        >= 0.83
    )


def test_learned_entity_resolution_precision_on_held_out_labels(spark, sample_dir):
    resolved = learning.learned_entity_resolution(spark, sample_dir)
    labels, requests = read_datasets(
        spark, sample_dir, "match_labels", "master_entities"
    )
    assert collect_sorted_rows(resolved, "request_id") == collect_sorted_rows(
        requests.distinct(), "request_id"
    )
    held_out = labels.filter(F.to_date("labelled_at") >= learning.TEST_FROM)
    metrics = (
        resolved.join(held_out, ["request_id", "company_id"])
        .agg(F.count("*"), F.avg("same_entity"))
        .first()
    )
    assert metrics[0] >= 30
    assert metrics[1] >= 0.85


def test_held_out_labels_are_evaluated_but_excluded_from_training(store, monkeypatch):
    conflicting_rows = [
        (100 + i, "Crude climbs", 0, None, "wire", None, at(20, month=3))
        for i in range(50)
    ]
    extra_rows = [
        (200, "Frankfurt slides", 1, "DAX", "wire", None, at(20, month=3)),
        (201, None, 1, "Oil", "wire", None, at(1)),
    ]
    publish(
        store,
        "news_headlines",
        TRAINING_ROWS + conflicting_rows + extra_rows + extra_rows,
    )
    columns = ("headline_id", "is_relevant", "exposure_asset", "risk_priority")
    analysis = collect_sorted_rows(
        jobs.analyse_with_learned_models(store, learning.TEST_FROM), *columns
    )
    assert len(analysis) == 61
    assert analysis[2] == (2, 0, "N/A", "LOW_PRIORITY")
    assert analysis[-3:] == [
        (149, 1, "Oil", "HIGH_PRIORITY"),
        (200, 1, "DAX", "HIGH_PRIORITY"),
        (201, None, "N/A", "LOW_PRIORITY"),
    ]
    assert collect_sorted_rows(
        store.read("news_headlines_relevance_model_metrics"), "tp", "fp", "recall"
    ) == [(1, 50, 1.0)]
    assert collect_sorted_rows(store.read("news_headlines_asset_model_metrics")) == [
        ("DAX", 1, 1.0, 1.0)
    ]

    monkeypatch.setattr(
        jobs.learning,
        "train_text_model",
        lambda *_: pytest.fail("a saved model was trained again"),
    )
    assert (
        collect_sorted_rows(
            jobs.analyse_with_learned_models(store, learning.TEST_FROM), *columns
        )
        == analysis
    )


def test_saved_matcher_scores_all_pairs_with_edge_case_names_and_vectors(
    spark, awkward_dir
):
    tables = ("match_labels", "master_entities", "company_names")
    store = create_scratch_store(spark, awkward_dir, *tables)
    scored = collect_sorted_rows(
        jobs.train_entity_matcher(store, learning.TEST_FROM), "label_id", "probability"
    )
    assert all(0 <= probability <= 1 for _, probability in scored)
    examples = build_match_examples(*map(store.read, tables), learning.TEST_FROM)
    rescored = predict_match(examples, load_model(store, "match_labels_model"))
    assert_rows_equal(collect_sorted_rows(rescored, "label_id", "probability"), scored)
    assert store.read("match_labels_model_metrics").first().accuracy is not None


def test_models_without_training_rows_return_null_predictions(spark, awkward_dir):
    store = create_scratch_store(
        spark,
        awkward_dir,
        "news_headlines",
        "match_labels",
        "master_entities",
        "company_names",
    )
    analysis = jobs.analyse_with_learned_models(store, BEFORE_ALL_LABELS)
    assert set(
        collect_sorted_rows(analysis, "is_relevant", "exposure_asset", "risk_priority")
    ) == {(None, "N/A", "LOW_PRIORITY")}
    scored = jobs.train_entity_matcher(store, BEFORE_ALL_LABELS)
    assert set(collect_sorted_rows(scored, "probability", "is_match")) == {(None, None)}
    resolved = jobs.resolve_with_learned_matcher(store, BEFORE_ALL_LABELS)
    assert set(collect_sorted_rows(resolved, "status", "score")) == {
        ("error", 0),
        ("no_candidates", 0),
    }


def test_asset_model_scores_only_relevant_headlines(spark):
    examples = make_df(spark, "news_headlines", TRAINING_ROWS).withColumn(
        "split", F.lit("train")
    )
    asset_model = Mock(
        wraps=train_text_model(examples.filter("relevant = 1"), "asset_label")
    )
    LearnedClassifier(train_text_model(examples, "relevant"), asset_model)(
        examples.select("headline")
    )
    assert collect_sorted_rows(
        asset_model.transform.call_args.args[0], "headline"
    ) == sorted((row[1],) for row in TRAINING_ROWS if row[2])
