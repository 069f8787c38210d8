"""Test toxicity feature extraction and classification. All abusive text here is synthetic test data."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from exposurelink.llm import queries
from exposurelink.llm.corpus import read_table
from exposurelink.llm.toxicity import fit_calibration, fit_toxicity
from exposurelink.llm.toxicity_features import extract_named_features
from tests.helpers import assert_rows_equal, make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    prose,
    add_conflicting_columns,
)

LEXICON = pa.table({"term": ["zork", "grumb-"], "evidence": [30.0, 12.0]})


def test_features_detect_obfuscation_and_respect_document_boundaries():
    texts = ["You utter 1d10t!", "m.o.r.o.n", "you SHOUT, zork grumbling", ""]
    features = {
        name: values.tolist()
        for name, values in extract_named_features(pa.array(texts), LEXICON).items()
    }
    assert features["insults"] == pytest.approx([1 / 3, 1, 0, 0])
    assert features["disguised"] == pytest.approx([1 / 3, 1, 0, 0])
    assert features["abuse_near_address"] == pytest.approx([1 / 6, 0, 1 / 8, 0])
    assert (
        features["learned_words"]
        == features["learned_stems"]
        == features["shouted"]
        == [0, 0, 1 / 4, 0]
    )
    assert features["exclamations"] == pytest.approx([1 / 14, 0, 0, 0])


def test_learns_unlisted_toxic_term_from_bounded_sample_and_scores_edge_cases(spark):
    rows = [
        (doc_id, prose(doc_id, 40) + " zork" * (doc_id % 4 == 0))
        for doc_id in range(400)
    ] + EDGE_CASE_ROWS
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)] + [
        (9001, 0),
        (9006, 0),
        (9007, 0),
    ]
    corpus_df = add_conflicting_columns(documents(spark, rows))
    model = fit_toxicity(
        corpus_df, labels(spark, label_rows), max_examples=150, trees=3
    )
    assert "zork" in model.lexicon["term"].to_pylist()
    assert sorted(model.calibration.predictions) == list(model.calibration.predictions)

    scored = model.score(corpus_df).toArrow()
    assert_rows_equal(
        collect_sorted_rows(scored, "doc_id", "text", "features"),
        [(*row, "mine") for row in rows],
    )
    scores = {
        (text or "", score)
        for text, score in collect_sorted_rows(scored, "text", "score")
    }
    assert len(scores) == len(dict(scores)) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300, 400)} < set(
        collect_sorted_rows(scored, "doc_id", "predicted")
    )
    assert model.score(documents(spark, [])).collect() == []


def test_calibration_reflects_observed_rates_and_is_strictly_increasing(spark):
    labelled_votes = [
        (0.1, 0),
        (0.2, 0),
        (0.3, 0),
        (0.4, 1),
        (0.6, 0),
        (0.8, 1),
        (0.9, 1),
    ]
    calibration = fit_calibration(
        make_df(spark, "vote double, label int", labelled_votes), clean=4, toxic=3
    )
    assert [calibration.predict(vote) for vote in (0.2, 0.5, 0.85)] == pytest.approx(
        [1 / 6, 29 / 60, 4 / 5]
    )
    scores = [calibration.predict(percent / 100) for percent in range(1, 100)]
    assert scores == sorted(set(scores)) and 0 < scores[0] and scores[-1] < 1


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "a"), (2, None), (3, "b")], [(0.5, 1)] * 3)]
)
def test_insufficient_training_data_falls_back_to_prior(spark, rows, expected):
    corpus_df = documents(spark, rows)
    model = fit_toxicity(corpus_df, labels(spark, [(1, 1), (2, 0)]))
    assert collect_sorted_rows(model.score(corpus_df), "score", "predicted") == expected


def test_query_meets_recall_and_false_positive_targets_on_holdout(spark, sample_dir):
    holdout_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labelled_df = holdout_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    positive_rates = dict(
        collect_sorted_rows(labelled_df.groupBy("toxic").agg(F.avg("predicted")))
    )
    assert positive_rates[1] >= 0.6 and positive_rates[0] <= 0.03
