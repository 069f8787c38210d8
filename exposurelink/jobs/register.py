"""Update the company register from the supplier's full snapshots or change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.operators.register import (
    apply_log,
    to_change_feed,
    diff_snapshots,
    compact_log,
    get_latest_snapshot,
    merge_snapshot,
)
from exposurelink.sources.datasets import SCHEMAS
from exposurelink.sources.store import Store
from exposurelink.sources.workspace import materialize


def write_change_set(
    store: Store,
    folder: str,
    commit_version: int,
    register: str = "company_names",
    extract: str = "company_extract",
) -> DataFrame:
    """Diff the register against a full snapshot and append the changes to a change feed folder as one commit."""
    snapshot_df = get_latest_snapshot(store.read(extract, SCHEMAS["company_extract"]))
    changes_df = materialize(
        diff_snapshots(store.read(register, "id bigint, name string"), snapshot_df)
    )
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    to_change_feed(changes_df, commit_version, now).write.parquet(folder, mode="append")
    return changes_df


def merge_extract(
    store: Store,
    register: str = "company_names",
    extract: str = "company_extract",
    target: str = "company_register",
) -> DataFrame:
    """Merge a full snapshot into ``target``, initializing it from ``register`` if it does not exist.

    Snapshot rows with a null id are written to ``<extract>_quarantine``. The target is replaced atomically.
    """
    if not store.exists(target):
        store.publish(target, store.read(register, SCHEMAS["company_names"]))
    target_df = store.read(target, SCHEMAS["company_names"])
    extract_df = store.read(extract, SCHEMAS["company_extract"])
    merged_df, _ = store.publish_all(
        {
            target: merge_snapshot(target_df, get_latest_snapshot(extract_df)),
            f"{extract}_quarantine": extract_df.filter(F.col("id").isNull()),
        }
    )
    return merged_df


def compact_changes(
    store: Store, changes: str = "company_changes", register: str = "company_names"
) -> DataFrame:
    """Publish the compacted change log as ``<changes>_compacted``, then apply it to produce ``<register>_snapshot``."""
    companies_df = store.read(register, SCHEMAS["company_names"])
    log_df = store.read(changes, SCHEMAS["company_changes"])
    compacted_df = store.publish(
        f"{changes}_compacted", compact_log(log_df, companies_df)
    )
    store.publish(f"{register}_snapshot", apply_log(companies_df, compacted_df))
    return compacted_df
