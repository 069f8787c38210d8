"""Classify news with a hosted model, logging its replies to avoid paying for the same valid answer twice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.jobs.news import publish_attempts
from exposurelink.operators.joins import salted_join
from exposurelink.operators.model_calls import (
    LanguageModel,
    ModelOutageError,
    check_model_availability,
)
from exposurelink.operators.replies import get_latest_attempts
from exposurelink.sources.batches import AppendTable
from exposurelink.sources.datasets import SCHEMAS
from exposurelink.sources.store import Store
from exposurelink.sources.workspace import materialize


class ReplyLog:
    """The ``<replies>_log`` view: a union of the ``replies`` table, if it exists, and all appended attempts."""

    def __init__(self, store: Store, replies: str):
        self._store, self.name = store, f"{replies}_log"
        self._appended = AppendTable(
            store, f"{replies}_appended", SCHEMAS["headline_replies"]
        )
        tables = [
            table for table in (replies, self._appended.name) if store.exists(table)
        ]
        selects = (
            f"SELECT {', '.join(self._appended.columns)} FROM {store.name(table)}"
            for table in tables
        )
        store.publish_view(self.name, " UNION ALL ".join(selects))

    def read(self) -> DataFrame:
        """Return all logged attempts."""
        return self._store.read(self.name, SCHEMAS["headline_replies"])

    def append(self, attempts: DataFrame, endpoint: str) -> None:
        """Append attempts so that each sorts after the previous attempt for the same headline.

        The input's ``replied_at`` column holds the timestamp of that previous attempt.
        """
        first_id = (self.read().agg(F.max("reply_id")).first()[0] or 0) + 1
        now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
        audit_columns = {
            "reply_id": first_id + F.monotonically_increasing_id(),
            "endpoint": F.lit(endpoint),
            "replied_at": F.greatest("replied_at", now),
        }
        self._appended.append(attempts.withColumns(audit_columns), first_id)


def analyse_with_model(
    store: Store,
    model: LanguageModel,
    news: str = "news_headlines",
    replies: str = "headline_replies",
) -> DataFrame:
    """Query a hosted model for answers missing from its log, then publish the risk analysis and its summaries.

    Every attempt is appended to ``<replies>_log`` before the next step, so a rerun resumes where the last one ended.
    Invalid replies go to ``<news>_reply_quarantine``. If the model is unavailable, ``ModelOutageError`` is raised and
    the published tables are left unchanged.
    """
    published, _ = _backfill_and_publish(store, model, news, replies)
    return published


def resume_analysis(
    store: Store,
    model: LanguageModel,
    news: str = "news_headlines",
    replies: str = "headline_replies",
) -> DataFrame:
    """Return the ``analyse_with_model`` output plus this run's ``prompts_sent`` and ``error_text`` per headline."""
    published, attempts = _backfill_and_publish(store, model, news, replies)
    call_stats = attempts.groupBy("headline").agg(
        F.count("*").cast("int").alias("sent"), F.max("error_text").alias("error")
    )
    return salted_join(
        published, call_stats, "headline", published.columns, "left"
    ).select(
        *published.drop("analysis_timestamp").columns,
        F.coalesce("sent", F.lit(0)).alias("prompts_sent"),
        F.col("error").alias("error_text"),
        "analysis_timestamp",
    )


def _backfill_and_publish(
    store: Store, model: LanguageModel, news: str, replies: str
) -> tuple[DataFrame, DataFrame]:
    """Backfill missing answers and publish the analysis, returning the published rows and this run's attempts."""
    log = ReplyLog(store, replies)
    is_relevant = F.col("is_relevant")
    headlines = materialize(store.read(news, "headline string").dropna().distinct())
    with_latest_attempt = headlines.join(
        get_latest_attempts(log.read(), model.name), "headline", "left"
    )
    backlog = materialize(
        with_latest_attempt.filter(~F.col("parse_ok").eqNullSafe(True))
    )

    def log_attempts(attempts: DataFrame) -> DataFrame:
        if not attempts.isEmpty():
            log.append(attempts, model.name)
        return attempts

    relevance_attempts = model.ask_relevance(
        backlog.filter(is_relevant.isNull()).select("headline", "replied_at")
    )
    relevance_attempts = log_attempts(
        relevance_attempts.withColumn("asset_pred_raw", F.lit(None).cast("string"))
    )
    relevant = relevance_attempts.unionByName(backlog, allowMissingColumns=True).filter(
        is_relevant == 1
    )
    asset_attempts = log_attempts(
        model.ask_asset(relevant.select("headline", "replied_at", "relevance_pred_raw"))
    )
    attempts = relevance_attempts.unionByName(asset_attempts, allowMissingColumns=True)
    check_model_availability(attempts)

    answers = materialize(
        get_latest_attempts(log.read(), model.name).join(
            headlines, "headline", "left_semi"
        )
    )
    if (
        store.exists(f"{news}_risk_analysis")
        and answers.agg(F.bool_or("parse_ok")).first()[0] is False
    ):
        raise ModelOutageError(
            f"no text has a usable answer; see {store.name(log.name)}"
        )
    return publish_attempts(store, news, answers), attempts
