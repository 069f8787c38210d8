"""Streaming ingestion of hosted classifier replies."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.operators.replies import (
    ATTEMPT_ORDER,
    validate_classifier_replies,
    quarantine_reason,
)
from exposurelink.operators.rows import latest
from exposurelink.sources.batches import UpsertTable
from exposurelink.sources.datasets import SCHEMAS
from exposurelink.sources.store import Store
from exposurelink.sources.workspace import run_concurrently
from exposurelink.streaming.runs import process_available_batches


def upsert_answers(
    store: Store, replies: DataFrame, table: str = "model_answers"
) -> DataFrame:
    """Upsert the latest valid answer per endpoint and headline; log invalid attempts once in ``<table>_quarantine``."""
    keys = ["endpoint", "headline"]
    answers_sink = UpsertTable(
        store,
        table,
        "endpoint string, headline string, reply_id bigint, replied_at timestamp_ntz, "
        "is_relevant int, exposure_asset string",
        keys,
        ATTEMPT_ORDER,
    )
    quarantine_sink = UpsertTable(
        store,
        f"{table}_quarantine",
        f"{SCHEMAS['headline_replies']}, reason string",
        ["reply_id"],
        ATTEMPT_ORDER,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("reason").isNull()
        run_concurrently(
            store.spark,
            partial(
                answers_sink.upsert,
                latest(batch_df.filter(is_valid), keys, ATTEMPT_ORDER),
                batch_id,
            ),
            partial(quarantine_sink.upsert, batch_df.filter(~is_valid), batch_id),
        )

    process_available_batches(
        store,
        table,
        validate_classifier_replies(replies).withColumn("reason", quarantine_reason()),
        process_batch,
    )
    return answers_sink.read()
