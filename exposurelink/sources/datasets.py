"""Schemas and Parquet readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from exposurelink.sources.store import Store

SCHEMAS = {
    "news_headlines": (
        "headline_id bigint, headline string, relevant int, asset_label string, feed string, "
        "published_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "headline_replies": (
        "reply_id bigint, headline string, endpoint string, relevance_pred_raw string, "
        "asset_pred_raw string, error_text string, replied_at timestamp_ntz"
    ),
    "asset_phrases": "phrase string, asset string, weight int",
    "clearing_members": "lei string, member_name string, embedding array<float>",
    "member_exposures": (
        "exposure_id bigint, member_name string, lei string, exposure_asset string, "
        "exposure_type string, exposure_value decimal(18,2)"
    ),
    "upload_lines": "file_name string, line_no bigint, dataset string, line_text string",
    "company_names": "id bigint, name string, embedding array<float>",
    "company_changes": (
        "change_id bigint, id bigint, name string, change_type string, commit_version bigint, "
        "committed_at timestamp_ntz"
    ),
    "company_change_vectors": "change_id bigint, embedding array<float>",
    "company_aliases": "alias_id bigint, company_id bigint, alias_name string, alias_type string",
    "company_extract": "id bigint, name string, extracted_at timestamp_ntz",
    "master_entities": (
        "request_id bigint, master_entity string, requested_at timestamp_ntz, embedding array<float>"
    ),
    "match_replies": (
        "reply_id bigint, request_id bigint, candidates array<string>, reply string, error_text string, "
        "replied_at timestamp_ntz"
    ),
    "match_labels": (
        "label_id bigint, request_id bigint, company_id bigint, same_entity int, labelled_at timestamp_ntz"
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path to the table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_dataset(spark, data_dir, name) for name in names]


def create_scratch_store(spark: SparkSession, data_dir: str, *names: str) -> Store:
    """Create a scratch schema with the named inputs registered as external tables. No data is copied."""
    store = Store.scratch(spark)
    for name in names:
        store.attach(name, dataset_path(data_dir, name), SCHEMAS[name])
    return store
