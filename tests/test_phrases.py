"""Tests for phrase-based headline classification and risk priority."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from exposurelink.functions.news import risk_priority
from exposurelink.operators import phrases
from exposurelink.operators.news import classify
from exposurelink.operators.phrases import PhraseScorer
from exposurelink.sources.datasets import read_datasets
from tests import awkward
from tests.helpers import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)


def brute_force_classify(text, phrase_rows):
    def normalize(text):
        return " ".join(re.findall("[a-z0-9/]+", text.lower()))

    if text is None:
        return None, "N/A"
    weights = {
        (normalize(phrase), asset): weight
        for phrase, asset, weight in sorted(phrase_rows, key=lambda row: row[2])
    }
    matches = [
        (phrase, asset)
        for phrase, asset in weights
        if phrase and f" {phrase} " in f" {normalize(text)} "
    ]
    scores = Counter()
    for phrase, asset in matches:
        if asset != "None":
            scores[asset] += weights[phrase, asset]
    return (
        (1, min(scores, key=lambda asset: (-scores[asset], asset), default="None"))
        if matches
        else (0, "N/A")
    )


def score_headlines(spark, texts, phrase_rows):
    scorer = PhraseScorer(make_df(spark, "asset_phrases", phrase_rows))
    return collect_sorted_rows(
        scorer(make_df(spark, "headline string", [(text,) for text in texts]))
    )


@pytest.mark.parametrize("max_inline_rules", [2000, 0], ids=["in the plan", "by joins"])
def test_overlapping_and_nested_phrase_scores_match_brute_force(
    spark, monkeypatch, hot_keys, max_inline_rules
):
    monkeypatch.setattr(phrases, "MAX_INLINE_RULES", max_inline_rules)
    rng = random.Random(2)

    def random_text(max_words):
        words = rng.choices(
            ["a", "AB", "abc", "b", "b/c", "c", "1", "x", "y"],
            k=rng.randint(1, max_words),
        )
        return "".join(
            word + rng.choice([" ", "-", " é ", "\n", "📈"]) for word in words
        )

    phrase_rows = [
        (random_text(4), rng.choice(["Oil", "DAX", "CAC40", "None"]), rng.randint(1, 3))
        for _ in range(25)
    ]
    phrase_rows += awkward.PHRASES
    texts = [random_text(9) for _ in range(600)] + awkward.TEXTS + ["a ab"] * 200
    assert_rows_equal(
        score_headlines(spark, texts, phrase_rows),
        [(text, *brute_force_classify(text, phrase_rows)) for text in texts],
    )


def test_no_headline_is_relevant_without_valid_phrases(spark):
    assert score_headlines(spark, [None, "Oil"], [("€", "EUR_USD", 1)]) == [
        (None, None, "N/A"),
        ("Oil", 0, "N/A"),
    ]


def test_risk_priority_for_each_relevance_and_asset_combination(spark):
    cases = [
        (1, "Oil", "HIGH_PRIORITY"),
        (1, "None", "MEDIUM_PRIORITY"),
        (1, "N/A", "MEDIUM_PRIORITY"),
        (1, None, "LOW_PRIORITY"),
        (0, "N/A", "LOW_PRIORITY"),
        (None, "N/A", "LOW_PRIORITY"),
    ]
    classified_df = make_df(spark, "is_relevant int, asset string", cases)
    assert_rows_equal(
        collect_sorted_rows(
            classified_df.select(
                "*", risk_priority(F.col("is_relevant"), F.col("asset"))
            )
        ),
        cases,
    )


def test_scoring_runs_in_one_pass_without_shuffle_or_python_udf(spark, sample_dir):
    headlines_df, phrases_df = read_datasets(
        spark, sample_dir, "news_headlines", "asset_phrases"
    )
    high_priority_df = classify(headlines_df, PhraseScorer(phrases_df)).filter(
        "risk_priority = 'HIGH_PRIORITY'"
    )
    plan = get_physical_plan(high_priority_df.select("exposure_asset"))
    assert plan.count("regexp_extract_all") == 1
    assert "ReadSchema: struct<headline:string>" in plan
    assert not re.search("Exchange|Python|Arrow", plan)
