"""Models trained on manual labels, as drop-in replacements for the hosted classifier and adjudicator.

Training returns None when the labels contain fewer than two classes; predictions are then null.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposurelink.functions.names import is_short_form, is_spelling_variant
from exposurelink.functions.vectors import cosine
from exposurelink.operators.adjudication import adjudicate_by_probabilities
from exposurelink.operators.news import deduplicate_headlines
from exposurelink.operators.pair_features import with_features, with_names
from exposurelink.operators.rows import collect_in_rank_order, with_column_computed_once
from exposurelink.sources.workspace import materialize
from exposurelink.vocabulary import ASSET_CLASSES, NOT_APPLICABLE

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Number of hash buckets for tokens. Hashing bounds the size of a text model without dropping any token.
WORD_SLOTS = 1 << 20


def build_relevance_examples(headlines: DataFrame, test_from: date) -> DataFrame:
    """Return deduplicated headlines with their ``split`` for the relevance model."""
    is_labelled = F.col("headline").isNotNull() & F.col("relevant").isin(0, 1)
    examples = headlines.withColumn(
        "split", _assign_split(is_labelled, "received_at", test_from)
    )
    return deduplicate_headlines(examples, "relevant", "split")


def build_asset_examples(headlines: DataFrame, test_from: date) -> DataFrame:
    """Return deduplicated headlines labelled relevant, with their ``split`` for the asset model."""
    relevant = headlines.filter(
        F.col("headline").isNotNull() & (F.col("relevant") == 1)
    )
    is_labelled = F.col("asset_label").isin(*ASSET_CLASSES)
    examples = relevant.withColumn(
        "split", _assign_split(is_labelled, "received_at", test_from)
    )
    return deduplicate_headlines(examples, "asset_label", "split")


def build_match_examples(
    labels: DataFrame, requests: DataFrame, companies: DataFrame, test_from: date
) -> DataFrame:
    """Return the labels of known request-company pairs, with their ``split`` and ``evidence`` features."""
    pairs = labels.withColumn(
        "split",
        _assign_split(F.col("same_entity").isin(0, 1), "labelled_at", test_from),
    )
    examples = _with_pair_features(pairs, requests, companies)
    return examples.select(
        "label_id", "request_id", "company_id", "same_entity", "split", "evidence"
    )


def train_text_model(examples: DataFrame, label_col: str) -> PipelineModel | None:
    """Fit Naive Bayes on the training split's tokens, using a fixed number of passes at any data size.

    Duplicate texts are merged and weighted by the square root of their count, so boilerplate cannot dominate.
    Vectors are L2-normalized to reduce the model's overconfidence. Every hash bucket found in at least two texts
    is a feature; the rest hold mostly proper names and are ignored, like unseen buckets.
    """
    headline_count = F.sum("count").over(Window.partitionBy("headline"))
    texts = materialize(
        examples.filter(F.col("split") == TRAIN)
        .groupBy("headline", F.col(label_col).cast("string").alias("class"))
        .count()
        .select(
            "class",
            _hash_tokens(F.col("headline")),
            (F.col("count") / F.sqrt(headline_count)).alias("weight"),
        )
    )
    classes = sorted(texts.agg(F.collect_set("class")).first()[0])
    if len(classes) < 2:
        return None
    stages = [
        CountVectorizer(
            inputCol="words",
            outputCol="counts",
            vocabSize=WORD_SLOTS,
            minDF=2,
            binary=True,
        ),
        Normalizer(inputCol="counts", outputCol="features"),
        NaiveBayes(weightCol="weight", smoothing=0.02),
        IndexToString(
            inputCol="prediction", outputCol="predicted_class", labels=classes
        ),
    ]
    class_index = F.array_position(F.lit(classes), F.col("class")) - 1
    return Pipeline(stages=stages).fit(texts.withColumn("label", class_index))


def predict_relevance(news: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``probability`` that the headline is relevant, and ``is_relevant``."""
    predictions = _predict_text(news, model, F.col("headline"))
    probability = F.col("_guess.chances")[1]
    return predictions.select(
        *news.columns,
        probability.alias("probability"),
        (probability >= 0.5).cast("int").alias("is_relevant"),
    )


def predict_asset(news: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the most probable ``exposure_asset`` and its ``confidence``."""
    predictions = _predict_text(news, model, F.col("headline"))
    return predictions.select(
        *news.columns,
        F.col("_guess.predicted_class").alias("exposure_asset"),
        F.array_max("_guess.chances").alias("confidence"),
    )


@dataclass(frozen=True)
class LearnedClassifier:
    """Two-stage classifier that predicts relevance, then the asset for relevant headlines only."""

    relevance: PipelineModel | None
    asset: PipelineModel | None

    def __call__(self, news: DataFrame) -> DataFrame:
        """Add ``is_relevant`` and ``exposure_asset`` to rows with a ``headline``."""
        is_relevant = F.col("is_relevant").eqNullSafe(1)
        scored = materialize(
            predict_relevance(news, self.relevance).drop("probability")
        )
        relevant = predict_asset(scored.filter(is_relevant), self.asset).drop(
            "confidence"
        )
        return relevant.unionByName(
            scored.filter(~is_relevant).withColumn(
                "exposure_asset", F.lit(NOT_APPLICABLE)
            )
        )


def with_match_features(pairs: DataFrame) -> DataFrame:
    """Add the ``evidence`` feature array, built from both names, ``request_embedding`` and ``company_embedding``."""
    cosine_similarity = cosine(F.col("request_embedding"), F.col("company_embedding"))
    pair_features = with_column_computed_once(
        with_features(pairs), "cosine", cosine_similarity
    )
    request_tokens = F.col("request_tokens")
    company_tokens = F.col("company_tokens")
    is_embedding_missing = F.col("cosine").isNull()
    features = [
        *map(
            F.col,
            (
                "same_norm",
                "is_acronym",
                "tokens_contained",
                "edit_ratio",
                "gram_similarity",
                "cosine",
            ),
        ),
        F.log1p("edit_distance"),
        is_short_form(request_tokens, company_tokens),
        is_spelling_variant(request_tokens, company_tokens),
        F.sort_array(request_tokens) == F.sort_array(company_tokens),
        F.size(request_tokens) == F.size(company_tokens),
        F.col("same_norm").isNull(),
        F.greatest(F.col("cosine") - 0.8, F.lit(0)),
        is_embedding_missing,
        F.when(is_embedding_missing, F.col("gram_similarity")),
    ]
    feature_array = F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )
    return pair_features.select(*pairs.columns, feature_array.alias("evidence"))


def train_matcher(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the training split to predict ``same_entity`` from ``evidence``."""
    train = examples.filter(F.col("split") == TRAIN)
    if len(train.agg(F.collect_set("same_entity")).first()[0]) < 2:
        return None
    regression = LogisticRegression(
        labelCol="same_entity", regParam=0.003, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[regression]).fit(
        train.withColumn("features", array_to_vector("evidence"))
    )


def predict_match(pairs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the match ``probability`` and ``is_match`` to pairs with ``evidence`` features."""
    scored = pairs
    probability = F.lit(None).cast("double")
    if model is not None:
        scored = model.transform(
            pairs.withColumn("features", array_to_vector("evidence"))
        )
        probability = vector_to_array("probability")[1]
    is_match = (F.col("probability") >= 0.5).cast("int")
    return scored.select(*pairs.columns, probability.alias("probability")).withColumn(
        "is_match", is_match
    )


@dataclass(frozen=True)
class LearnedAdjudicator:
    """Adjudicator backed by the trained matcher. Input rows must have a unique ``request_id``.

    The ``requests`` and ``companies`` tables supply each pair's names and embeddings.
    """

    model: PipelineModel | None
    requests: DataFrame
    companies: DataFrame

    def __call__(self, shortlists: DataFrame) -> DataFrame:
        """Add the resolution to each row. Without a model, rows with candidates are marked as errors."""
        shortlists = materialize(shortlists)
        pairs = shortlists.select(
            "request_id", F.posexplode("candidate_ids").alias("rank", "company_id")
        )
        scored = predict_match(
            _with_pair_features(pairs, self.requests, self.companies), self.model
        )
        probabilities = collect_in_rank_order("probability")["probability"].alias(
            "probabilities"
        )
        joined = shortlists.join(
            scored.groupBy("request_id").agg(probabilities), "request_id", "left"
        )
        if self.model is None:
            error_text = F.when(F.size("candidates") > 0, "no matcher could be trained")
            joined = joined.withColumn(
                "error_text", F.coalesce("error_text", error_text)
            )
        return adjudicate_by_probabilities(joined).drop("probabilities")


def _with_pair_features(
    pairs: DataFrame, requests: DataFrame, companies: DataFrame
) -> DataFrame:
    enriched_pairs = with_names(
        pairs,
        requests.select(
            "request_id", "master_entity", F.col("embedding").alias("request_embedding")
        ),
        companies.select("id", "name", F.col("embedding").alias("company_embedding")),
    )
    return with_match_features(enriched_pairs)


def _assign_split(is_labelled: Column, time_col: str, test_from: date) -> Column:
    """Split labelled rows by time to mirror production: train on earlier rows and test on later ones."""
    return F.when(
        is_labelled, F.when(F.to_date(time_col) < test_from, TRAIN).otherwise(TEST)
    ).otherwise(UNLABELLED)


def _hash_tokens(text: Column) -> Column:
    """Hash words and percent signs into buckets, adding a constant token so the vocabulary is never empty."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|%"), 0)
    buckets = F.transform(
        tokens, lambda token: F.pmod(F.xxhash64(token), WORD_SLOTS).cast("string")
    )
    return F.concat(F.array(F.lit("")), F.coalesce(buckets, F.array())).alias("words")


def _predict_text(
    news: DataFrame, model: PipelineModel | None, text: Column
) -> DataFrame:
    """Add ``_guess``: the predicted class and class probabilities, or null if the text or model is missing."""
    if model is None:
        return news.withColumn(
            "_guess",
            F.lit(None).cast("struct<predicted_class string, chances array<double>>"),
        )
    prediction = F.struct(
        "predicted_class", vector_to_array("probability").alias("chances")
    )
    scored = with_column_computed_once(
        model.transform(news.select("*", _hash_tokens(text))),
        "_guess",
        F.when(text.isNotNull(), prediction),
    )
    return scored.select(*news.columns, "_guess")
