"""Link classified news to the members that hold the affected assets.

There are only a few assets, so joins on the asset key are heavily skewed. Before joining, positions are
therefore aggregated to ``holdings`` (see ``aggregate_holdings``) and news to the output grain. This also
avoids counting a position once per headline. ``stories`` are high-priority classified news rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposurelink.functions.measures import to_money, sum_money, safe_divide
from exposurelink.functions.news import news_event_time
from exposurelink.operators.joins import DimensionTable
from exposurelink.operators.rows import top_k_per_group
from exposurelink.vocabulary import NOT_APPLICABLE

_HOLDER_COLUMNS = ("lei", "member_name", "exposure_value")

# A burst is a day with at least BURST_FACTOR times the mean daily headline count of the previous BASELINE_DAYS days.
BURST_FACTOR = 2
BASELINE_DAYS = 14


def compute_headline_impact(news: DataFrame, holdings: DataFrame) -> DataFrame:
    """Left join each headline to the holders of its asset. Unmatched headlines have null member columns."""
    holders = holdings.filter(F.col("exposure_asset") != NOT_APPLICABLE).select(
        "exposure_asset", *_HOLDER_COLUMNS
    )
    joined = DimensionTable(holders).join(
        news, "exposure_asset", ["headline_id"], "left"
    )
    return joined.select(
        "headline_id", "headline", "is_relevant", "exposure_asset", *_HOLDER_COLUMNS
    )


def member_alerts(stories: DataFrame, holdings: DimensionTable) -> DataFrame:
    """Return one alert row per story and member that holds its asset."""
    joined = holdings.join(stories, "exposure_asset", ["headline"])
    return joined.select(
        "headline", "lei", "member_name", "exposure_asset", "exposure_value"
    )


def get_affected_members(stories: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return each member's assets in the news, their distinct headline count and the member's exposure to them."""
    headline_counts = stories.groupBy("exposure_asset").agg(
        F.count_distinct("headline").alias("texts")
    )
    return (
        holdings.join(headline_counts, "exposure_asset")
        .groupBy("lei", "member_name")
        .agg(
            F.sort_array(F.collect_set("exposure_asset")).alias("assets"),
            F.sum("texts").alias("headline_count"),
            sum_money("exposure_value").alias("total_exposure"),
            sum_money("long_exposure").alias("long_exposure"),
            sum_money("short_exposure").alias("short_exposure"),
        )
    )


def get_affected_holdings(stories: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the holdings whose asset is in the news, with that asset's headline count."""
    headline_counts = stories.groupBy("exposure_asset").agg(
        F.count("*").alias("headline_count")
    )
    return holdings.join(headline_counts, "exposure_asset").select(
        "exposure_asset",
        "lei",
        "member_name",
        "headline_count",
        "position_count",
        "exposure_value",
    )


def compute_exposure_at_risk(stories: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute the member count, total exposure and largest holder for each distinct headline and asset."""
    headlines = stories.groupBy("headline", "exposure_asset").agg(
        F.count_distinct("headline_id").alias("headline_count")
    )
    asset_exposure = holdings.groupBy("exposure_asset").agg(
        F.count("*").alias("members"),
        F.sum("exposure_value").alias("total"),
        F.min_by("lei", F.struct(-F.col("exposure_value"), "lei")).alias("top_lei"),
        F.max("exposure_value").alias("top_exposure"),
    )
    joined = DimensionTable(asset_exposure).join(
        headlines, "exposure_asset", ["headline"], "left"
    )
    return joined.select(
        *headlines.columns,
        F.coalesce("members", F.lit(0)).alias("member_count"),
        to_money(F.col("total")).alias("total_exposure"),
        "top_lei",
        "top_exposure",
    )


def get_affected_positions(stories: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the positions whose asset is in the news, without duplicating them per headline."""
    return DimensionTable(_get_assets_in_news(stories)).join(
        positions, "asset_class", positions.columns
    )


def get_largest_holders(
    stories: DataFrame, holdings: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` members by exposure for each asset in the news, with their share of its total."""
    exposure = F.col("exposure_value")
    shares = (
        holdings.withColumnRenamed("exposure_asset", "asset_class")
        .join(_get_assets_in_news(stories), "asset_class")
        .withColumn(
            "share",
            safe_divide(
                exposure, F.sum(exposure).over(Window.partitionBy("asset_class"))
            ),
        )
    )
    ranked = top_k_per_group(shares, ["asset_class"], [exposure.desc(), "lei"], count)
    return ranked.select("asset_class", "rank", *_HOLDER_COLUMNS, "share")


def compute_daily_impact(stories: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute the exposure affected by news per day and member, and its share of the member's total exposure."""
    member_exposure = F.sum("exposure_value").over(Window.partitionBy("lei"))
    return (
        _count_daily_texts(stories)
        .join(holdings.withColumn("whole_book", member_exposure), "exposure_asset")
        .groupBy("news_date", "lei")
        .agg(
            F.count("*").cast("int").alias("asset_count"),
            F.sum("texts").alias("headline_count"),
            sum_money("exposure_value").alias("exposure_hit"),
            safe_divide(F.sum("exposure_value"), F.max("whole_book")).alias(
                "book_share"
            ),
        )
    )


def detect_news_bursts(stories: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the days on which an asset's distinct headline count spiked, with the exposure at risk.

    ``usual_count`` is the daily mean over the previous ``BASELINE_DAYS`` days, or since the asset's first headline
    if that is more recent. Days without news count as zero.
    """
    day = F.unix_date("news_date")
    asset_window = Window.partitionBy("exposure_asset").orderBy(day)
    prior_days = F.least(day - F.min(day).over(asset_window), F.lit(BASELINE_DAYS))
    prior_headline_count = F.coalesce(
        F.sum("texts").over(asset_window.rangeBetween(-BASELINE_DAYS, -1)), F.lit(0)
    )
    bursts = (
        _count_daily_texts(stories)
        .withColumn("usual_count", safe_divide(prior_headline_count, prior_days))
        .filter(F.col("texts") >= BURST_FACTOR * F.col("usual_count"))
    )
    asset_exposure = holdings.groupBy("exposure_asset").agg(
        F.count("*").alias("members"), F.sum("exposure_value").alias("total")
    )
    return bursts.join(asset_exposure, "exposure_asset", "left").select(
        "news_date",
        "exposure_asset",
        F.col("texts").alias("headline_count"),
        "usual_count",
        F.coalesce("members", F.lit(0)).alias("member_count"),
        to_money(F.col("total")).alias("total_exposure"),
    )


def _get_assets_in_news(stories: DataFrame) -> DataFrame:
    return stories.select(F.col("exposure_asset").alias("asset_class")).distinct()


def _count_daily_texts(stories: DataFrame) -> DataFrame:
    grouped = stories.groupBy(
        F.to_date(news_event_time()).alias("news_date"), "exposure_asset"
    )
    return grouped.agg(F.count_distinct("headline").alias("texts"))
