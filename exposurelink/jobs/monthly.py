"""Update the risk table incrementally by month, scoring each distinct text only once."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelink.operators.news import Classifier, classify, deduplicate_headlines
from exposurelink.operators.replies import LookupClassifier
from exposurelink.sources.store import Store
from exposurelink.sources.workspace import materialize

_FEED_SCHEMA = "headline_id bigint, headline string, received_at timestamp_ntz"
_SCORES_SCHEMA = (
    "headline string, is_relevant int, exposure_asset string, scored_month date"
)
_ANALYSIS_SCHEMA = (
    "headline_id bigint, run_month date, scored_month date, "
    "is_relevant int, exposure_asset string, risk_priority string"
)


def lay_out_by_month(store: Store, news: str = "news_headlines") -> DataFrame:
    """Publish the feed as ``<news>_by_month``, partitioned by ``received_month``, for monthly runs to read.

    Timestamp range filters do not skip Parquet row groups, so without this every backfill run scans the whole feed.
    """
    feed_df = store.read(news, _FEED_SCHEMA).withColumn(
        "received_month", _received_month()
    )
    return store.publish(f"{news}_by_month", feed_df, partition_by="received_month")


def read_monthly_headlines(store: Store, month: date, feed: str) -> DataFrame:
    """Return a month's deduplicated headlines, from its ``received_month`` partition if available, else by a full scan."""
    if "received_month" in store.read(feed).columns:
        feed_df = store.read(feed, f"{_FEED_SCHEMA}, received_month date")
    else:
        feed_df = store.read(feed, _FEED_SCHEMA).withColumn(
            "received_month", _received_month()
        )
    return deduplicate_headlines(
        feed_df.filter(F.col("received_month") == month.replace(day=1))
    )


def analyse_month(
    store: Store,
    month: date,
    classifier: Classifier,
    news: str = "news_headlines",
    feed: str | None = None,
) -> None:
    """Upsert the headlines received in one month into ``<news>_monthly_risk_analysis``.

    Headlines are read once, from ``feed`` if the news has been partitioned by month. Only texts missing from
    ``<news>_monthly_scores`` are scored. Each table is updated atomically, scores first, so an interrupted run
    is safe to retry.
    """
    month = month.replace(day=1)
    headlines_df = materialize(read_monthly_headlines(store, month, feed or news))
    scores_df = _append_missing_scores(
        store, f"{news}_monthly_scores", headlines_df, classifier, month
    )
    analysis_df = classify(
        headlines_df, LookupClassifier(scores_df, extra=("scored_month",))
    ).drop("headline")
    existing_df = (
        read_monthly_analysis(store, news)
        .filter(F.col("run_month") == month)
        .drop("run_month")
    )
    if not existing_df.isEmpty():
        analysis_df = analysis_df.unionByName(
            existing_df.join(headlines_df, "headline_id", "left_anti")
        )
    store.publish_partition(
        f"{news}_monthly_risk_analysis", analysis_df, "run_month", month
    )


def read_monthly_analysis(store: Store, news: str = "news_headlines") -> DataFrame:
    """Return the risk analysis for all months processed so far."""
    table = f"{news}_monthly_risk_analysis"
    store.ensure_partitioned(table, _ANALYSIS_SCHEMA, "run_month")
    return store.read(table, _ANALYSIS_SCHEMA)


def _received_month() -> Column:
    return F.trunc(F.to_date("received_at"), "month")


def _append_missing_scores(
    store: Store, table: str, news: DataFrame, classifier: Classifier, month: date
) -> DataFrame:
    """Score texts missing from the table, add them to the ``month`` partition, and return scores covering ``news``.

    The table grows every month, so it is joined only once.
    """
    store.ensure_partitioned(table, _SCORES_SCHEMA, "scored_month")
    existing_df = store.read(table)
    scored_month = F.col("scored_month")
    texts_df = materialize(
        news.select("headline")
        .dropna()
        .distinct()
        .join(existing_df, "headline", "left")
    )
    new_scores_df = classifier(
        texts_df.filter(scored_month.isNull()).select("headline")
    )
    partition_df = existing_df.filter(scored_month == month).drop("scored_month")
    store.publish_partition(
        table, partition_df.unionByName(new_scores_df), "scored_month", month
    )
    return texts_df.filter(scored_month != month).unionByName(
        store.read(table).filter(scored_month == month)
    )
