"""Summary metrics for a classification run.

The summaries take the output of ``count_by_class``, which has one row per class, so their unpartitioned
windows process only a few rows regardless of the size of the news table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposurelink.functions.measures import percentage
from exposurelink.functions.news import priority_rank, risk_priority
from exposurelink.operators.rows import with_global_row_number
from exposurelink.vocabulary import HIGH_PRIORITY


def count_by_class(news: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute ``headline_count`` per relevance and asset by counting rows, or summing ``weight`` if given."""
    count = F.sum(weight) if weight else F.count("*")
    return news.groupBy("is_relevant", "exposure_asset").agg(
        count.alias("headline_count")
    )


def percent_of_total(count: str) -> Column:
    """Return each row's percentage of the column total. Intended for summaries with one row per class."""
    return percentage(F.col(count), F.sum(count).over(Window.partitionBy()))


def compute_relevance_shares(class_counts: DataFrame) -> DataFrame:
    """Return the count and percentage of relevant, irrelevant and unclassified headlines."""
    relevance_counts = class_counts.groupBy("is_relevant").agg(
        F.sum("headline_count").alias("count")
    )
    return relevance_counts.withColumn("percentage", percent_of_total("count")).orderBy(
        "is_relevant"
    )


def compute_summary_counts(class_counts: DataFrame) -> DataFrame:
    """Return the total, relevant and asset-mapped headline counts. The last two are null for empty input."""
    is_relevant = F.col("is_relevant")

    def count_headlines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("headline_count")).otherwise(0))

    is_mapped = risk_priority(is_relevant, F.col("exposure_asset")) == HIGH_PRIORITY
    return class_counts.agg(
        F.coalesce(F.sum("headline_count"), F.lit(0)).alias("Total Headlines"),
        count_headlines_where(is_relevant == 1).alias("Relevant Headlines"),
        count_headlines_where(is_mapped).alias("Headlines with Asset Mapping"),
    ).unpivot([], None, "metric", "count")


def compute_asset_shares(class_counts: DataFrame) -> DataFrame:
    """Return the distribution of relevant headlines by asset, ranked by descending count."""
    rank_window = Window.orderBy(
        F.desc("headline_count"), F.asc_nulls_last("exposure_asset")
    )
    return class_counts.filter(F.col("is_relevant") == 1).select(
        "exposure_asset",
        "headline_count",
        percent_of_total("headline_count").alias("percentage"),
        F.row_number().over(rank_window).alias("rank"),
    )


def rank_by_priority(news: DataFrame) -> DataFrame:
    """Number classified headlines by priority, then text, so the sort order can be restored after a write."""
    rank = priority_rank(F.col("risk_priority")).alias("priority_rank")
    ranked = news.select(
        "headline_id", "headline", "exposure_asset", "risk_priority", rank
    )
    return with_global_row_number(
        ranked, ["priority_rank", "headline", "headline_id"], "report_position"
    )
