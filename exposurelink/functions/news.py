"""Priority and event-time expressions for classified headlines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from exposurelink.vocabulary import (
    HIGH_PRIORITY,
    LOW_PRIORITY,
    MEDIUM_PRIORITY,
    NO_ASSET,
    NOT_APPLICABLE,
)


def asset_if_relevant(is_relevant: Column, asset: Column) -> Column:
    """Return ``asset`` for relevant headlines; otherwise return 'N/A' without evaluating ``asset``."""
    return F.when(is_relevant == 1, asset).otherwise(NOT_APPLICABLE)


def risk_priority(is_relevant: Column, asset: Column) -> Column:
    """Assign high priority to relevant news with an asset, medium without one, and low if irrelevant or unanswered."""
    is_unmapped = asset.isin(NO_ASSET, NOT_APPLICABLE)
    return (
        F.when((is_relevant == 1) & ~is_unmapped, HIGH_PRIORITY)
        .when((is_relevant == 1) & is_unmapped, MEDIUM_PRIORITY)
        .otherwise(LOW_PRIORITY)
    )


def priority_rank(priority: Column) -> Column:
    """Map high, medium and low priority to 1, 2 and 3."""
    return (
        F.when(priority == HIGH_PRIORITY, 1)
        .when(priority == MEDIUM_PRIORITY, 2)
        .otherwise(3)
    )


def news_event_time() -> Column:
    """Return a headline's event time: ``published_at``, falling back to ``received_at`` if the source omitted it."""
    return F.coalesce("published_at", "received_at")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
