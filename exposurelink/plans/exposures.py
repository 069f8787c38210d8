"""Queries on clearing member positions and the impact of news on them."""

from pyspark.sql import DataFrame, SparkSession

from exposurelink.jobs.exposures import (
    propose_members,
    publish_daily_impact,
    publish_impact,
    quarantine_positions,
)
from exposurelink.operators import exposures, impact
from exposurelink.operators.adjudication import aggregate_exposure_by_company
from exposurelink.operators.name_search import NameSearch, index_names
from exposurelink.operators.news import filter_high_priority
from exposurelink.operators.phrases import PhraseScorer
from exposurelink.sources.datasets import (
    read_dataset,
    read_datasets,
    create_scratch_store,
)

_BOOK = ("member_exposures", "clearing_members", "asset_phrases")


def exposure_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of current members, with asset class, side and instrument."""
    return _load_exposure_book(spark, data_dir).select(
        "exposure_id",
        "lei",
        "member_name",
        "asset_class",
        "side",
        "instrument",
        "exposure_value",
    )


def exposure_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine positions that are malformed or match no member, and return their validation errors."""
    store = create_scratch_store(
        spark, data_dir, "member_exposures", "clearing_members"
    )
    return quarantine_positions(store).select("exposure_id", "lei", "faults")


def orphan_position_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a member for each position with a missing or unknown LEI, and publish the results for review."""
    return propose_members(
        create_scratch_store(spark, data_dir, "member_exposures", "clearing_members")
    )


def exposure_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposure by asset, side (long or short) and instrument (outright or volatility)."""
    return exposures.aggregate_by_side(_load_exposure_book(spark, data_dir))


def exposure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate position size quantiles per asset."""
    return exposures.estimate_size_quantiles(_load_exposure_book(spark, data_dir))


def asset_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets that appear only in model responses or only in positions."""
    tables = read_datasets(
        spark, data_dir, "headline_replies", "member_exposures", "asset_phrases"
    )
    return exposures.find_unmatched_assets(*tables)


def member_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names reported under multiple LEIs, where aggregating by name would combine different members."""
    return exposures.find_name_conflicts(
        *read_datasets(spark, data_dir, "member_exposures", "clearing_members")
    )


def news_exposure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join headlines to exposed members, keeping unmatched headlines, and publish the result."""
    return publish_impact(
        create_scratch_store(spark, data_dir, "news_headlines", *_BOOK)
    )


def affected_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members affected by high-priority news, with the assets and exposure involved."""
    return impact.get_affected_members(
        _load_high_priority_news(spark, data_dir), _load_holdings(spark, data_dir)
    )


def headline_exposure_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the affected member count and total exposure for each high-priority headline."""
    return impact.compute_exposure_at_risk(
        _load_high_priority_news(spark, data_dir), _load_holdings(spark, data_dir)
    )


def top_members_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five members by exposure for each asset in high-priority news."""
    return impact.get_largest_holders(
        _load_high_priority_news(spark, data_dir), _load_holdings(spark, data_dir)
    )


def daily_member_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each member's book is affected by news, and publish the result by day."""
    return publish_daily_impact(
        create_scratch_store(spark, data_dir, "news_headlines", *_BOOK)
    )


def asset_news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an asset's headline count is at least twice its baseline, with the exposure at risk."""
    return impact.detect_news_bursts(
        _load_high_priority_news(spark, data_dir), _load_holdings(spark, data_dir)
    )


def resolved_entity_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate news-affected exposure by LEI and the registered company that each reported name resolves to."""
    positions, members, phrases = read_datasets(spark, data_dir, *_BOOK)
    book = exposures.build_book(
        positions.withColumnRenamed("member_name", "reported_name"), members, phrases
    )
    affected = impact.get_affected_positions(
        _load_high_priority_news(spark, data_dir), book
    )
    return aggregate_exposure_by_company(
        affected,
        NameSearch(index_names(read_dataset(spark, data_dir, "company_names"))),
    )


def _load_exposure_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposures.build_book(*read_datasets(spark, data_dir, *_BOOK))


def _load_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposures.aggregate_holdings(_load_exposure_book(spark, data_dir))


def _load_high_priority_news(spark: SparkSession, data_dir: str) -> DataFrame:
    headlines, phrases = read_datasets(
        spark, data_dir, "news_headlines", "asset_phrases"
    )
    return filter_high_priority(headlines, PhraseScorer(phrases))
