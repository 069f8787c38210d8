"""Jobs that validate member positions and publish news impact reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.news import news_event_time
from exposurelink.jobs.indexes import build_name_index
from exposurelink.jobs.news import load_phrase_scorer, publish_risk_analysis
from exposurelink.operators.adjudication import adjudicate_by_rules_unless_tied
from exposurelink.operators.exposures import (
    build_book,
    find_invalid_positions,
    aggregate_holdings,
)
from exposurelink.operators.impact import compute_daily_impact, compute_headline_impact
from exposurelink.operators.joins import DimensionTable
from exposurelink.operators.name_search import NameSearch
from exposurelink.operators.news import filter_high_priority
from exposurelink.sources.datasets import SCHEMAS
from exposurelink.sources.store import Store

_MEMBERS_SCHEMA = "lei string, member_name string"
_TIMESTAMPED_HEADLINES_SCHEMA = (
    "headline string, published_at timestamp_ntz, received_at timestamp_ntz"
)


def read_holdings(
    store: Store,
    exposures: str = "member_exposures",
    members: str = "clearing_members",
    phrases: str = "asset_phrases",
) -> DataFrame:
    """Return each current member's holdings by asset class, aggregated from reported or uploaded positions."""
    asset_aliases = store.read(phrases, SCHEMAS["asset_phrases"])
    return aggregate_holdings(
        build_book(
            store.read(exposures), store.read(members, _MEMBERS_SCHEMA), asset_aliases
        )
    )


def quarantine_positions(
    store: Store, exposures: str = "member_exposures", members: str = "clearing_members"
) -> DataFrame:
    """Write invalid positions, with all their columns and validation errors, to ``<exposures>_quarantine``."""
    invalid = find_invalid_positions(
        store.read(exposures, SCHEMAS["member_exposures"]),
        store.read(members, _MEMBERS_SCHEMA),
    )
    return store.publish(f"{exposures}_quarantine", invalid)


def propose_members(
    store: Store,
    exposures: str = "member_exposures",
    members: str = "clearing_members",
    key: str = "lei",
    text: str = "member_name",
) -> DataFrame:
    """Propose a member for each position with a missing or unknown LEI by matching on its reported name.

    Members are indexed on the ``key`` and ``text`` columns. Proposals are written to ``<exposures>_proposed_members``
    for review; the positions are not modified. If several members tie for the best match, none is proposed.
    """
    index = build_name_index(store, members, key, text)
    known_leis = DimensionTable(
        index.select(
            F.col("id").cast("string").alias("lei"), F.lit(True).alias("is_known")
        )
    )
    positions = known_leis.join(
        store.read(exposures, SCHEMAS["member_exposures"]),
        "lei",
        ["exposure_id"],
        "left",
    )
    unmatched = (
        positions.filter(F.col("is_known").isNull())
        .withColumnRenamed("member_name", "master_entity")
        .distinct()
    )
    proposals = adjudicate_by_rules_unless_tied(
        NameSearch(index).with_candidates(unmatched)
    ).select(
        "exposure_id",
        F.col("lei").alias("reported_lei"),
        F.col("master_entity").alias("reported_name"),
        "exposure_asset",
        "exposure_value",
        F.col("candidate_ids").alias("candidate_leis"),
        "status",
        F.col("company_id").alias("lei"),
        "best_match",
        "score",
    )
    return store.publish(f"{exposures}_proposed_members", proposals)


def publish_impact(
    store: Store,
    news: str = "news_headlines",
    exposures: str = "member_exposures",
    members: str = "clearing_members",
    phrases: str = "asset_phrases",
) -> DataFrame:
    """Publish the risk analysis, then ``<news>_impact``, which lists the members exposed to each headline."""
    classified = publish_risk_analysis(store, news, load_phrase_scorer(store, phrases))
    impact = compute_headline_impact(
        classified, read_holdings(store, exposures, members, phrases)
    )
    return store.publish(f"{news}_impact", impact)


def lay_out_by_day(store: Store, news: str = "news_headlines") -> DataFrame:
    """Publish the feed's headlines as ``<news>_by_day``, partitioned by ``news_date`` for single-day reruns.

    Late-arriving headlines go to their event date's partition. Any that arrive after this run are missing until
    the next one.
    """
    headlines = _read_dated_headlines(store, news).hint("rebalance", "news_date")
    return store.publish(f"{news}_by_day", headlines, partition_by="news_date")


def publish_daily_impact(
    store: Store,
    day: date | None = None,
    news: str = "news_headlines",
    exposures: str = "member_exposures",
    members: str = "clearing_members",
    phrases: str = "asset_phrases",
    feed: str | None = None,
) -> DataFrame:
    """Backfill ``<news>_daily_impact``, partitioned by ``news_date``; given a ``day``, overwrite only that partition.

    If ``feed`` names a date-partitioned copy of the news, a single-day run reads only that day's partition.
    """
    table = f"{news}_daily_impact"
    headlines = _read_dated_headlines(store, feed or news)
    if day is not None:
        headlines = headlines.filter(F.col("news_date") == day)
    stories = filter_high_priority(headlines, load_phrase_scorer(store, phrases))
    report = compute_daily_impact(
        stories, read_holdings(store, exposures, members, phrases)
    )
    if day is None:
        # Each date has only one row per member, so one file per partition is enough.
        repartitioned = report.repartition(
            store.spark.sparkContext.defaultParallelism, "news_date"
        )
        return store.publish(table, repartitioned, partition_by="news_date")
    store.publish_partition(table, report, "news_date", day)
    return store.read(table).select(*report.columns)


def _read_dated_headlines(store: Store, feed: str) -> DataFrame:
    if "news_date" in store.read(feed).columns:
        return store.read(feed, f"{_TIMESTAMPED_HEADLINES_SCHEMA}, news_date date")
    return store.read(feed, _TIMESTAMPED_HEADLINES_SCHEMA).withColumn(
        "news_date", F.to_date(news_event_time())
    )
