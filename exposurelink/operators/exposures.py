"""Enrich positions with member and asset class data, then validate and aggregate them.

The member and phrase tables are joined without hints, so Spark broadcasts them only when their
measured size is within the broadcast threshold.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposurelink.functions.binding import literal_map
from exposurelink.functions.measures import sum_money
from exposurelink.functions.names import norm_name
from exposurelink.functions.replies import parse_json_object, string_field_flags
from exposurelink.functions.text import is_blank, normalize_key
from exposurelink.operators.rows import with_column_computed_once
from exposurelink.vocabulary import NO_ASSET, NOT_APPLICABLE

# Maps each normalized exposure type to its side and instrument.
EXPOSURE_TYPES = {
    "long": ("Long", "Outright"),
    "short": ("Short", "Outright"),
    "longvol": ("Long", "Vol"),
    "shortvol": ("Short", "Vol"),
}

LEI_PATTERN = r"\A[A-Z0-9]{20}\z"

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Gives a quantile rank error of about 0.04% with a sketch of roughly 200 kB.
QUANTILE_SKETCH_SIZE = 8192


def with_asset_class(df: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``asset_class`` by looking up the normalized ``exposure_asset`` (null if unknown)."""
    spellings = F.explode(F.array(normalize_key("asset"), normalize_key("phrase")))
    aliases = (
        phrases.filter(F.col("asset") != NO_ASSET)
        .select(spellings.alias("_alias"), "asset")
        .filter(F.col("_alias") != "")
        .groupBy("_alias")
        .agg(F.min("asset").alias("asset_class"))
    )
    return df.join(
        aliases, normalize_key("exposure_asset") == F.col("_alias"), "left"
    ).drop("_alias")


def build_book(
    positions: DataFrame, members: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Return current members' positions, enriched with ``asset_class``, ``side`` and ``instrument``.

    ``member_name`` is replaced with the name from the member table. Exact duplicate rows are dropped if there is an
    ``exposure_id`` column; uploaded positions have no id, so they are not deduplicated.
    """
    positions = positions.drop("member_name")
    if "exposure_id" in positions.columns:
        positions = positions.distinct()
    member_positions = positions.join(members.select("lei", "member_name"), "lei")
    parsed_type = literal_map(EXPOSURE_TYPES, "array<string>")[
        normalize_key("exposure_type")
    ]
    return with_asset_class(member_positions, phrases).withColumns(
        {"side": parsed_type[0], "instrument": parsed_type[1]}
    )


def aggregate_holdings(book: DataFrame) -> DataFrame:
    """Aggregate gross exposure by member and asset class (including null). Long and short positions are not netted."""

    def sum_side(side: str) -> Column:
        return sum_money(F.when(F.col("side") == side, F.col("exposure_value")))

    return book.groupBy(
        "lei", "member_name", F.col("asset_class").alias("exposure_asset")
    ).agg(
        F.count("*").alias("position_count"),
        sum_money("exposure_value").alias("exposure_value"),
        sum_side("Long").alias("long_exposure"),
        sum_side("Short").alias("short_exposure"),
    )


def find_invalid_positions(positions: DataFrame, members: DataFrame) -> DataFrame:
    """Return positions that fail schema validation or have an unknown member, with all failed checks in ``faults``."""
    has_valid_lei = F.coalesce(F.col("lei").rlike(LEI_PATTERN), F.lit(False))
    checks = {
        "missing_name": is_blank("member_name"),
        "bad_lei": ~has_valid_lei,
        "unknown_member": has_valid_lei & F.col("_is_member").isNull(),
        "missing_asset": is_blank("exposure_asset"),
        "bad_type": ~F.coalesce(
            normalize_key("exposure_type").isin(*EXPOSURE_TYPES), F.lit(False)
        ),
        "bad_value": F.coalesce(F.col("exposure_value") < 0, F.lit(True)),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    flagged = positions.join(
        members.select("lei", F.lit(True).alias("_is_member")), "lei", "left"
    )
    return (
        with_column_computed_once(flagged, "faults", failed_checks)
        .filter(F.size("faults") > 0)
        .select(*positions.columns, "faults")
        .distinct()
    )


def aggregate_by_side(book: DataFrame) -> DataFrame:
    """Aggregate positions by asset class, side and instrument."""
    return book.groupBy("asset_class", "side", "instrument").agg(
        F.count("*").alias("position_count"),
        F.count_distinct("lei").alias("member_count"),
        sum_money("exposure_value").alias("total_exposure"),
        F.max("exposure_value").alias("largest_exposure"),
    )


def estimate_size_quantiles(book: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of position size per asset class.

    The KLL sketch stores integer cents, so each estimate is an observed value, even beyond double precision.
    """
    cents = (F.col("exposure_value") * 100).cast("bigint")
    sketches = (
        book.filter(F.col("exposure_value").isNotNull())
        .groupBy("asset_class")
        .agg(
            F.count("*").alias("position_count"),
            F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )

    def get_quantile(rank: float) -> Column:
        estimate = F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        return (estimate * F.lit(Decimal("0.01"))).cast("decimal(18,2)")

    return sketches.withColumns(
        {name: get_quantile(rank) for name, rank in QUANTILES.items()}
    ).drop("sketch")


def find_name_conflicts(positions: DataFrame, members: DataFrame) -> DataFrame:
    """Return normalized names reported under multiple member LEIs, with the position count and exposure per LEI."""
    lei_totals = (
        positions.select("exposure_id", "member_name", "lei", "exposure_value")
        .distinct()
        .groupBy("member_name", "lei")
        .agg(
            F.count("*").alias("positions"), sum_money("exposure_value").alias("value")
        )
        .join(members.select("lei", F.col("member_name").alias("listed_name")), "lei")
        .groupBy(norm_name("member_name").alias("norm_name"), "lei", "listed_name")
        .agg(
            F.sum("positions").alias("position_count"),
            sum_money("value").alias("total_exposure"),
        )
    )
    # Each window partition has at most one row per current member, regardless of how many positions use the name.
    lei_count = (
        F.count("norm_name").over(Window.partitionBy("norm_name")).alias("lei_count")
    )
    counted = lei_totals.select(
        "norm_name", "lei", "listed_name", lei_count, "position_count", "total_exposure"
    )
    return counted.filter(F.col("lei_count") > 1)


def find_unmatched_assets(
    replies: DataFrame, positions: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Return assets found only in model replies or only in positions, which an inner join would drop."""
    field = "exposure_asset"
    predicted_asset = F.when(
        string_field_flags("asset_pred_raw", [field])[field],
        parse_json_object("asset_pred_raw", [field])[field],
    )
    reply_counts = (
        replies.filter(F.col("asset_pred_raw").isNotNull())
        .groupBy("asset_pred_raw")
        .agg(F.count_distinct("reply_id").alias("rows"))
    )
    news_assets = (
        with_column_computed_once(reply_counts, field, predicted_asset)
        .filter(~F.col(field).isin(NO_ASSET, NOT_APPLICABLE))
        .select(field, "rows", F.lit("news_only").alias("source"))
    )
    position_assets = (
        positions.filter(F.col(field).isNotNull())
        .groupBy(field)
        .agg(
            F.count_distinct("exposure_id").alias("rows"),
            F.lit("exposures_only").alias("source"),
        )
    )
    return (
        with_asset_class(news_assets.unionByName(position_assets), phrases)
        .groupBy(F.coalesce("asset_class", normalize_key(field)).alias("asset_key"))
        .agg(
            F.collect_set("source").alias("sources"),
            F.sum("rows").alias("row_count"),
            F.sort_array(F.collect_set(field)).alias("spellings"),
        )
        .filter(F.size("sources") == 1)
        .select(
            "asset_key", F.col("sources")[0].alias("found_in"), "row_count", "spellings"
        )
    )
