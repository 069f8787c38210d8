"""Prepare requests for a model's batch API and validate its logged replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.prompts import (
    ASSET,
    RELEVANCE,
    PromptSpec,
    build_json_object,
)
from exposurelink.operators.news import distinct_texts
from exposurelink.operators.replies import (
    MATCH_FIELDS,
    OK,
    validate_classifier_replies,
    check_match_replies,
    get_latest_attempts,
)
from exposurelink.sources.datasets import SCHEMAS
from exposurelink.sources.store import Store
from exposurelink.sources.workspace import materialize
from exposurelink.vocabulary import SMALL_MODEL

CLASSIFIER_RESULT_COLUMNS = (
    "relevance_verdict",
    "is_relevant",
    "asset_verdict",
    "exposure_asset",
    "parse_ok",
)


def write_relevance_requests(
    store: Store, folder: str, news: str = "news_headlines", endpoint: str = SMALL_MODEL
) -> DataFrame:
    """Write a relevance request for each headline to a new folder as JSON Lines, keyed by ``headline_id``."""
    headlines_df = materialize(
        store.read(news, "headline_id bigint, headline string").distinct()
    )
    requests_df = headlines_df.select(
        "headline_id", RELEVANCE.prompt("headline").alias("prompt")
    )
    _write_requests(
        requests_df, F.col("headline_id").cast("string"), RELEVANCE, endpoint, folder
    )
    return requests_df


def write_asset_requests(
    store: Store,
    folder: str,
    news: str = "news_headlines",
    replies: str = "headline_replies",
    endpoint: str = SMALL_MODEL,
) -> DataFrame:
    """Write an asset request for each relevant text to a new folder, keyed by the text's SHA-256 hash."""
    attempts_df = get_latest_attempts(
        store.read(replies, SCHEMAS["headline_replies"]), endpoint
    )
    relevant_df = attempts_df.filter(F.col("is_relevant") == 1).select("headline")
    texts_df = distinct_texts(
        store.read(news, "headline_id bigint, headline string")
    ).join(relevant_df, "headline")
    requests_df = materialize(texts_df).withColumn("prompt", ASSET.prompt("headline"))
    _write_requests(requests_df, F.sha2("headline", 256), ASSET, endpoint, folder)
    return requests_df


def validate_headline_replies(
    store: Store, replies: str = "headline_replies"
) -> DataFrame:
    """Split classifier replies into ``<replies>_checked`` and its quarantine table; return all validation results."""
    replies_df = store.read(replies, SCHEMAS["headline_replies"]).distinct()
    valid_df, invalid_df = store.publish_with_quarantine(
        f"{replies}_checked",
        validate_classifier_replies(replies_df),
        F.col("parse_ok"),
        good=[
            "reply_id",
            "headline",
            "endpoint",
            "replied_at",
            *CLASSIFIER_RESULT_COLUMNS,
        ],
        bad=[*replies_df.columns, *CLASSIFIER_RESULT_COLUMNS],
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).select(
        "reply_id", *CLASSIFIER_RESULT_COLUMNS
    )


def validate_match_replies(store: Store, replies: str = "match_replies") -> DataFrame:
    """Split adjudicator replies into ``<replies>_checked`` and its quarantine table; return all validation results."""
    replies_df = store.read(replies, SCHEMAS["match_replies"]).distinct()
    result_columns = ["reply_id", "request_id", "verdict", *MATCH_FIELDS]
    valid_df, invalid_df = store.publish_with_quarantine(
        f"{replies}_checked",
        check_match_replies(replies_df),
        F.col("verdict") == OK,
        good=[*result_columns, "replied_at"],
        bad=[*replies_df.columns, "verdict"],
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).select(
        *result_columns
    )


def _write_requests(
    requests_df: DataFrame,
    custom_id: Column,
    prompt_spec: PromptSpec,
    endpoint: str,
    folder: str,
) -> None:
    json_line = build_json_object(
        {"method": "POST", "url": "/v1/chat/completions"},
        custom_id=F.concat(F.lit('"'), custom_id, F.lit('"')),
        body=prompt_spec.request("prompt", model=endpoint),
    )
    requests_df.filter(F.col("prompt").isNotNull()).select(json_line).write.text(folder)
