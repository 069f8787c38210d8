"""Streaming headline classification. Late headlines are never dropped, and duplicates are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.news import hour_start, news_event_time
from exposurelink.operators.impact import member_alerts
from exposurelink.operators.joins import DimensionTable
from exposurelink.operators.news import Classifier, classify, filter_high_priority
from exposurelink.operators.phrases import PhraseScorer
from exposurelink.operators.reports import percent_of_total
from exposurelink.sources.batches import AppendTable, UpsertTable
from exposurelink.sources.store import Store
from exposurelink.streaming.runs import deduplicate_stream, process_available_batches


def append_risk_analysis(
    store: Store,
    headlines: DataFrame,
    classifier: Classifier,
    table: str = "live_risk_analysis",
) -> DataFrame:
    """Append each new headline to ``table`` with its classification and risk priority."""
    sink = AppendTable(
        store,
        table,
        "headline_id bigint, headline string, received_at timestamp_ntz, "
        "is_relevant int, exposure_asset string, risk_priority string",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.append(classify(batch_df, classifier), batch_id)

    process_available_batches(
        store,
        table,
        _deduplicate_headline_stream(headlines, "received_at"),
        process_batch,
    )
    return sink.read()


def alert_members(
    store: Store,
    headlines: DataFrame,
    classifier: Classifier,
    holdings: DataFrame,
    table: str = "member_alerts",
) -> DataFrame:
    """Append an alert for each member holding a high-priority headline's asset, once per distinct text.

    An inline phrase scorer filters the stream before deduplication, so the state store holds only texts that can
    trigger an alert. Other classifiers may be expensive, so all texts are deduplicated first and classified once.
    """
    sink = AppendTable(
        store,
        table,
        "headline string, lei string, member_name string, exposure_asset string, exposure_value decimal(38,2)",
    )
    holdings_dim = DimensionTable(holdings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.append(
            member_alerts(filter_high_priority(batch_df, classifier), holdings_dim),
            batch_id,
        )

    text_stream = headlines.select("headline")
    if isinstance(classifier, PhraseScorer) and classifier.is_inline:
        text_stream = filter_high_priority(text_stream, classifier).select("headline")
    process_available_batches(
        store, table, deduplicate_stream(text_stream, "headline"), process_batch
    )
    return sink.read()


def track_priority_shares(
    store: Store,
    headlines: DataFrame,
    classifier: Classifier,
    table: str = "priority_shares",
) -> DataFrame:
    """Upsert the running count, percentage and latest headline per priority and asset into ``table``."""
    keys = ["risk_priority", "exposure_asset"]
    sink = UpsertTable(
        store,
        table,
        "risk_priority string, exposure_asset string, headline_count bigint, percentage decimal(5,2), "
        "latest_headline_id bigint, last_received_at timestamp_ntz, as_of_batch bigint",
        keys,
        order=["as_of_batch"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified_df = classify(batch_df, classifier).select(
            *keys,
            F.lit(1).alias("headline_count"),
            F.col("headline_id").alias("latest_headline_id"),
            F.col("received_at").alias("last_received_at"),
        )
        latest_headline = F.max(F.struct("last_received_at", "latest_headline_id"))
        totals_df = (
            classified_df.unionByName(
                sink.before(batch_id).select(*classified_df.columns)
            )
            .groupBy(*keys)
            .agg(
                F.sum("headline_count").alias("headline_count"),
                latest_headline.alias("latest"),
            )
            .select(
                "*", "latest.*", percent_of_total("headline_count").alias("percentage")
            )
        )
        sink.upsert(
            totals_df.withColumn("as_of_batch", F.lit(batch_id).cast("bigint")),
            batch_id,
        )

    process_available_batches(
        store,
        table,
        _deduplicate_headline_stream(headlines, "received_at"),
        process_batch,
    )
    return sink.read()


def track_hourly_counts(
    store: Store,
    headlines: DataFrame,
    classifier: Classifier,
    table: str = "asset_hourly_counts",
) -> DataFrame:
    """Count high-priority headlines per asset and publication hour; late records update their event-time hour."""
    keys = ["exposure_asset", "hour_start"]
    sink = UpsertTable(
        store,
        table,
        "exposure_asset string, hour_start timestamp_ntz, headline_count bigint, last_received_at timestamp_ntz",
        keys,
        order=["headline_count"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = (
            filter_high_priority(batch_df, classifier)
            .groupBy(
                "exposure_asset", hour_start(news_event_time()).alias("hour_start")
            )
            .agg(F.count("*").alias("added"), F.max("received_at").alias("added_at"))
        )
        updates_df = batch_counts_df.join(sink.before(batch_id), keys, "left").select(
            *keys,
            (F.col("added") + F.coalesce("headline_count", F.lit(0))).alias(
                "headline_count"
            ),
            F.greatest("added_at", "last_received_at").alias("last_received_at"),
        )
        sink.upsert(updates_df, batch_id)

    process_available_batches(
        store,
        table,
        _deduplicate_headline_stream(headlines, "published_at", "received_at"),
        process_batch,
    )
    return sink.read()


def _deduplicate_headline_stream(headlines: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(
        headlines.select("headline_id", "headline", *columns), "headline_id"
    )
