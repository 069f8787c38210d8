"""Queries on changes to the company register."""

from pyspark.sql import DataFrame, SparkSession

from exposurelink.jobs.register import compact_changes, merge_extract, write_change_set
from exposurelink.operators.aliases import find_former_name_matches
from exposurelink.operators.register import build_name_history
from exposurelink.operators.rows import preview
from exposurelink.sources.datasets import (
    read_dataset,
    read_datasets,
    create_scratch_store,
)


def company_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten companies for inspection before building an index."""
    return preview(
        read_dataset(spark, data_dir, "company_names").select("id", "name"), "id"
    )


def company_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the register against the supplier extract and write the result as a change feed."""
    store = create_scratch_store(spark, data_dir, "company_names", "company_extract")
    return write_change_set(store, store.new_folder("change_feed"), commit_version=1)


def company_extract_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the supplier extract into the stored register, flagging names that need re-embedding."""
    return merge_extract(
        create_scratch_store(spark, data_dir, "company_names", "company_extract")
    )


def company_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to one entry per company and publish it with a new register snapshot."""
    return compact_changes(
        create_scratch_store(spark, data_dir, "company_names", "company_changes")
    )


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's names with their effective version ranges, for auditing past resolutions."""
    return build_name_history(
        *read_datasets(spark, data_dir, "company_names", "company_changes")
    )


def former_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that match a company's former name, along with its current name."""
    requests = read_dataset(spark, data_dir, "master_entities")
    return find_former_name_matches(requests, company_name_history(spark, data_dir))
