"""Queries over the archived lines of uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from exposurelink.jobs.uploads import load_uploads, trace_uploads
from exposurelink.sources.datasets import read_dataset, create_scratch_store
from exposurelink.sources.uploads import audit_lines


def exposures_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load positions from the uploaded exposure files, quarantining invalid lines."""
    store = create_scratch_store(spark, data_dir, "upload_lines")
    return load_uploads(
        store,
        store.new_folder("uploads"),
        "exposures",
        "exposures",
        archive="upload_lines",
    )


def headlines_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load headlines and optional labels from the uploaded news files, quarantining invalid lines."""
    store = create_scratch_store(spark, data_dir, "upload_lines")
    return load_uploads(
        store,
        store.new_folder("uploads"),
        "headlines",
        "headlines",
        archive="upload_lines",
    )


def upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped, loaded and rejected lines in each uploaded file."""
    return audit_lines(read_dataset(spark, data_dir, "upload_lines"))


def uploads_to_member_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files and return the holdings affected by their news, publishing each stage's table."""
    store = create_scratch_store(
        spark, data_dir, "upload_lines", "asset_phrases", "clearing_members"
    )
    return trace_uploads(store, f"{store.location}/uploads", archive="upload_lines")
