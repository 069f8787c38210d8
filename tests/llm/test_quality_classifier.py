"""Test the quadratic discriminant classifier against its closed-form posterior and on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from exposurelink.llm import queries
from exposurelink.llm.corpus import get_binary_labels, read_table
from exposurelink.llm.quality_classifier import fit_quality_model
from exposurelink.llm.text_statistics import STATISTICS, with_statistics
from tests.helpers import assert_rows_equal, make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    prose,
    add_conflicting_columns,
)


def test_scores_match_regularized_gaussian_posterior(spark):
    targets = np.arange(90) % 3 > 0
    features = np.random.default_rng(0).normal(size=(90, len(STATISTICS))) * (
        2 - targets[:, None]
    )
    stats_df = make_df(
        spark,
        "doc_id bigint, statistics array<double>",
        list(enumerate(features.tolist())),
    )
    model = fit_quality_model(
        stats_df,
        labels(spark, list(enumerate(map(int, targets)))),
        pooling=0.3,
        shrinkage=0.2,
    )

    class_covs = [np.cov(features[targets == label].T, bias=True) for label in (0, 1)]
    pooled_cov = (class_covs[0] + 2 * class_covs[1]) / 3
    densities = []
    for label, prior in ((0, 31), (1, 61)):
        covariance = 0.8 * (0.7 * class_covs[label] + 0.3 * pooled_cov) + np.diag(
            0.2 * np.diag(pooled_cov) + 1e-4
        )
        centred = features - features[targets == label].mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        densities.append(
            prior * np.exp(-squared_distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    scores = [
        score
        for _, score in collect_sorted_rows(model.score(stats_df), "doc_id", "score")
    ]
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_edge_case_scores_depend_only_on_text(spark):
    # The low-quality documents are synthetic.
    rows = [
        (doc_id, prose(doc_id, 80).replace(" ", " " if doc_id % 2 else "### "))
        for doc_id in range(40)
    ]
    rows += EDGE_CASE_ROWS
    stats_df = with_statistics(add_conflicting_columns(documents(spark, rows)))
    scored = fit_quality_model(
        stats_df, labels(spark, [(doc_id, doc_id % 2) for doc_id in range(30)])
    ).score(stats_df)
    scored = scored.toArrow()
    assert_rows_equal(collect_sorted_rows(scored, "doc_id", "text"), rows)
    scores = {
        (text or "", score)
        for text, score in collect_sorted_rows(scored, "text", "score")
    }
    assert len(scores) == len(dict(scores)) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {(doc_id, doc_id % 2) for doc_id in range(30, 40)} < set(
        collect_sorted_rows(scored, "doc_id", "predicted")
    )


@pytest.mark.parametrize(
    ("marks", "expected"), [([], (0.5, 1)), ([(9004, 0), (9005, 0)], (0.25, 0))]
)
def test_missing_class_falls_back_to_prior(spark, marks, expected):
    stats_df = with_statistics(documents(spark, EDGE_CASE_ROWS))
    scored_df = fit_quality_model(stats_df, labels(spark, marks)).score(stats_df)
    assert_rows_equal(
        collect_sorted_rows(scored_df, "score", "predicted"),
        [expected] * len(EDGE_CASE_ROWS),
    )


def test_empty_input_returns_no_rows(spark):
    stats_df = with_statistics(documents(spark, []))
    assert (
        fit_quality_model(stats_df, labels(spark, [(1, 1)])).score(stats_df).collect()
        == []
    )


def test_drops_invalid_labels_and_resolves_conflicts(spark):
    labels_df = make_df(
        spark,
        "doc_id bigint, quality int",
        [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (3, 0), (4, 7)],
    )
    assert collect_sorted_rows(get_binary_labels(labels_df, "quality")) == [
        (1, 1),
        (3, 0),
    ]


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    holdout_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    labelled_df = holdout_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    acceptance_rates = dict(
        collect_sorted_rows(labelled_df.groupBy("quality").agg(F.avg("predicted")))
    )
    assert acceptance_rates[1] >= 0.97 and acceptance_rates[0] <= 0.1
