"""Change data capture for the company register: diff snapshots, apply changes and build name history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposurelink.operators.rows import latest

# Ordering columns used to select the latest change for each company.
CHANGE_ORDER = ("commit_version", "change_id")

# Each company's history is partitioned into slices of this many versions to bound the work per task.
VERSIONS_PER_SLICE = 100_000


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the feed's upserts and deletes with an ``is_deleted`` flag, dropping preimages and unknown types."""
    change_type = F.col("change_type")
    return changes.filter(
        change_type.isin("insert", "update_postimage", "delete")
    ).select(
        "id",
        *CHANGE_ORDER,
        (change_type == "delete").alias("is_deleted"),
        F.when(change_type != "delete", F.col("name")).alias("name"),
    )


def get_latest_snapshot(extract: DataFrame) -> DataFrame:
    """Return the latest name per id in a supplier extract, breaking ties by greatest name with nulls last."""
    valid_rows = extract.filter(F.col("id").isNotNull())
    return latest(valid_rows, ["id"], ["extracted_at", "name"]).select("id", "name")


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of the register."""
    change_type = (
        F.when(F.col("in_old").isNull(), "insert")
        .when(F.col("in_new").isNull(), "delete")
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), "update")
    )
    return (
        _prefix_side_columns(old, "old")
        .join(_prefix_side_columns(new, "new"), "id", "full")
        .select("id", change_type.alias("change_type"), "old_name", "new_name")
        .filter(F.col("change_type").isNotNull())
    )


def to_change_feed(
    changes: DataFrame, commit_version: int, committed_at: Column
) -> DataFrame:
    """Convert ``diff_snapshots`` output to one change feed commit. Each id is unique, so it serves as ``change_id``."""
    change_type = F.col("change_type")
    return changes.select(
        F.col("id").alias("change_id"),
        "id",
        F.when(change_type == "delete", F.col("old_name"))
        .otherwise(F.col("new_name"))
        .alias("name"),
        F.when(change_type == "update", "update_postimage")
        .otherwise(change_type)
        .alias("change_type"),
        F.lit(commit_version).cast("bigint").alias("commit_version"),
        committed_at.cast("timestamp_ntz").alias("committed_at"),
    )


def merge_snapshot(register: DataFrame, copy: DataFrame) -> DataFrame:
    """Refresh the register from the full snapshot ``copy``, keeping embeddings only for unchanged names."""
    existing = register.select(
        "id", F.lit(True).alias("in_old"), F.col("name").alias("old_name"), "embedding"
    )
    action = (
        F.when(F.col("in_old").isNull(), "inserted")
        .when(F.col("old_name").eqNullSafe(F.col("name")), "unchanged")
        .otherwise("updated")
    )
    embedding = F.when(action == "unchanged", F.col("embedding"))
    return (
        copy.join(existing, "id", "left")
        .select("id", "name", action.alias("action"), embedding.alias("embedding"))
        .withColumn(
            "needs_embedding", F.col("name").isNotNull() & F.col("embedding").isNull()
        )
    )


def compact_log(changes: DataFrame, register: DataFrame) -> DataFrame:
    """Return the latest change per company, including deletes, with its ``net_effect`` on the register."""
    latest_changes = latest(
        filter_valid_changes(changes).distinct(),
        ["id"],
        CHANGE_ORDER,
        F.count("*").alias("change_count"),
    )
    is_deleted = F.col("is_deleted")
    is_registered = F.col("in_old").isNotNull()
    net_effect = (
        F.when(is_deleted, F.when(is_registered, "delete").otherwise("none"))
        .when(~is_registered, "insert")
        .when(F.col("name").eqNullSafe(F.col("old_name")), "none")
        .otherwise("update")
    )
    return latest_changes.join(
        _prefix_side_columns(register, "old"), "id", "left"
    ).select(
        "id",
        "commit_version",
        "is_deleted",
        "name",
        "change_count",
        net_effect.alias("net_effect"),
    )


def apply_log(register: DataFrame, compacted_log: DataFrame) -> DataFrame:
    """Apply ``compact_log`` output to the register. New and renamed companies have no embedding yet."""
    net_changes = compacted_log.filter(F.col("net_effect") != "none")
    upserts = net_changes.filter(~F.col("is_deleted")).select("id", "name")
    return register.join(net_changes, "id", "left_anti").unionByName(
        upserts, allowMissingColumns=True
    )


def build_name_history(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of company names by commit version, treating the register as version 0."""
    state = F.struct("is_deleted", "name")
    initial = register.withColumn("is_deleted", F.lit(False)).select(
        "id", F.lit(0).cast("bigint").alias("valid_from"), state.alias("state")
    )
    commits = (
        filter_valid_changes(changes.filter(F.col("commit_version") > 0))
        .groupBy("id", F.col("commit_version").alias("valid_from"))
        .agg(F.max_by(state, "change_id").alias("state"))
    )
    intervals = _build_validity_intervals(initial.unionByName(commits))
    return intervals.filter(~F.col("state.is_deleted")).select(
        "id", "valid_from", "valid_to", "state.name"
    )


def _prefix_side_columns(copy: DataFrame, side: str) -> DataFrame:
    return copy.select(
        "id", F.lit(True).alias(f"in_{side}"), F.col("name").alias(f"{side}_name")
    )


def _build_validity_intervals(states: DataFrame) -> DataFrame:
    """Merge each id's consecutive rows with the same ``state`` into intervals with a ``valid_to``.

    Rows are merged within version slices first. Only a slice's first and last intervals can cross
    a slice boundary, so only those go through the window over the id's full history.
    """
    version_slice = F.call_function(
        "div", F.col("valid_from"), F.lit(VERSIONS_PER_SLICE)
    )
    slice_window = Window.partitionBy("id", "slice").orderBy("valid_from")
    slice_intervals = (
        states.withColumn("slice", version_slice)
        .withColumn("before", F.lag("state").over(slice_window))
        .filter(~F.col("state").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("valid_from").over(slice_window))
    )
    is_interior = F.col("before").isNotNull() & F.col("valid_to").isNotNull()
    is_continuation = F.col("before").isNull() & F.col("state").eqNullSafe(
        F.lag("state").over(slice_window)
    )
    return (
        slice_intervals.withColumn("slice", F.when(is_interior, F.col("slice")))
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.lead("valid_from").over(slice_window))
        )
        .withColumn("starts", ~is_continuation)
        .withColumn("stretch", F.count_if("starts").over(slice_window))
        .groupBy("id", "slice", "stretch", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )
