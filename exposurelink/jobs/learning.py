"""Train and save models, and evaluate them on a held-out test set.

Labels from ``test_from`` onward form the test set. Metrics for a model ``M`` are published as ``M_metrics``.
"""

from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.jobs.news import publish_risk_analysis
from exposurelink.jobs.resolution import resolve_by_spelling
from exposurelink.operators import learning
from exposurelink.operators.evaluation import (
    compute_binary_metrics,
    compute_per_class_metrics,
)
from exposurelink.sources.datasets import SCHEMAS
from exposurelink.sources.models import load_model, save_model
from exposurelink.sources.store import Store
from exposurelink.sources.workspace import materialize, run_concurrently
from exposurelink.vocabulary import DEFAULT_CANDIDATES

_LABELLED_HEADLINES_SCHEMA = "headline_id bigint, headline string, relevant int, asset_label string, received_at timestamp_ntz"


def train_relevance(
    store: Store, test_from: date, news: str = "news_headlines"
) -> PipelineModel | None:
    """Train a relevance classifier on analyst labels and save it as ``<news>_relevance_model``."""
    examples_df = learning.build_relevance_examples(
        store.read(news, _LABELLED_HEADLINES_SCHEMA), test_from
    )
    model = learning.train_text_model(examples_df, "relevant")
    metrics_df = compute_binary_metrics(
        learning.predict_relevance(_filter_test_split(examples_df), model),
        "relevant",
        ["is_relevant"],
    )
    return _save_model_if_trained(store, f"{news}_relevance_model", model, metrics_df)


def train_asset(
    store: Store, test_from: date, news: str = "news_headlines"
) -> PipelineModel | None:
    """Train an asset classifier on analyst labels and save it as ``<news>_asset_model``."""
    examples_df = learning.build_asset_examples(
        store.read(news, _LABELLED_HEADLINES_SCHEMA), test_from
    )
    model = learning.train_text_model(examples_df, "asset_label")
    metrics_df = compute_per_class_metrics(
        learning.predict_asset(_filter_test_split(examples_df), model),
        "asset_label",
        "exposure_asset",
    )
    return _save_model_if_trained(store, f"{news}_asset_model", model, metrics_df)


def analyse_with_learned_models(
    store: Store, test_from: date, news: str = "news_headlines"
) -> DataFrame:
    """Publish the risk analysis using the saved relevance and asset models, training any that are missing."""
    models = run_concurrently(
        store.spark,
        lambda: load_model(store, f"{news}_relevance_model")
        or train_relevance(store, test_from, news),
        lambda: load_model(store, f"{news}_asset_model")
        or train_asset(store, test_from, news),
    )
    return publish_risk_analysis(store, news, learning.LearnedClassifier(*models))


def train_entity_matcher(
    store: Store,
    test_from: date,
    labels: str = "match_labels",
    requests: str = "master_entities",
    register: str = "company_names",
) -> DataFrame:
    """Train an entity matcher on labelled name pairs, save it as ``<labels>_model``, and score all pairs."""
    examples_df = materialize(
        learning.build_match_examples(
            store.read(labels, SCHEMAS["match_labels"]),
            store.read(requests, SCHEMAS["master_entities"]),
            store.read(register, SCHEMAS["company_names"]),
            test_from,
        )
    )
    model = learning.train_matcher(examples_df)
    scored_df = learning.predict_match(examples_df, model)
    _save_model_if_trained(
        store,
        f"{labels}_model",
        model,
        compute_binary_metrics(
            _filter_test_split(scored_df), "same_entity", ["is_match"]
        ),
    )
    return scored_df


def resolve_with_learned_matcher(
    store: Store,
    test_from: date,
    labels: str = "match_labels",
    requests: str = "master_entities",
    register: str = "company_names",
    candidates: int = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Resolve the requests with the saved matcher as the adjudicator, training it first if it is missing."""
    if not store.exists(f"{labels}_model"):
        train_entity_matcher(store, test_from, labels, requests, register)
    adjudicator = learning.LearnedAdjudicator(
        load_model(store, f"{labels}_model"),
        store.read(requests, SCHEMAS["master_entities"]),
        store.read(register, SCHEMAS["company_names"]),
    )
    return resolve_by_spelling(store, requests, register, candidates, adjudicator)


def _filter_test_split(examples_df: DataFrame) -> DataFrame:
    return examples_df.filter(F.col("split") == learning.TEST)


def _save_model_if_trained(
    store: Store, name: str, model: PipelineModel | None, metrics_df: DataFrame
) -> PipelineModel | None:
    """Save the model and its metrics. If no model could be trained, keep the previously saved one."""
    if model is not None:
        run_concurrently(
            store.spark,
            partial(save_model, store, name, model),
            partial(store.publish, f"{name}_metrics", metrics_df),
        )
    return model
