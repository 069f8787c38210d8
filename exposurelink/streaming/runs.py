"""Helpers for reading Parquet directories as streams and processing all available micro-batches."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from exposurelink.operators.rows import create_empty_df
from exposurelink.sources.datasets import SCHEMAS, dataset_path, read_dataset
from exposurelink.sources.store import Store
from exposurelink.sources.workspace import materialize

DEFAULT_FILES_PER_BATCH = 1000

# Duplicates can arrive at any time, so a watermark cannot evict deduplication state; it must be stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    dataset: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the declared schema of ``dataset``."""
    return (
        spark.readStream.schema(SCHEMAS[dataset])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def replay_as_stream(
    store: Store, data_dir: str, dataset: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as about ``num_batches`` micro-batches, or more if those would be very large.

    A table with too few files is first rewritten as smaller files, preserving the delivery order of its rows.
    """
    df = read_dataset(store.spark, data_dir, dataset)
    source_dir = dataset_path(data_dir, dataset)
    if len(df.inputFiles()) < num_batches:
        source_dir = store.new_folder(f"{dataset}_replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(source_dir)
        df = store.spark.read.schema(df.schema).parquet(source_dir)
    files_per_batch = min(
        max(len(df.inputFiles()) // num_batches, 1), DEFAULT_FILES_PER_BATCH
    )
    return read_file_stream(store.spark, source_dir, dataset, files_per_batch)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    Streaming ``dropDuplicates`` shuffles every duplicate, so a hot key would overload a single task.
    To limit this skew, each task deduplicates its own Arrow batches before the shuffle.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def process_available_batches(
    store: Store,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler(batch_df, batch_id)`` for every available micro-batch, then stop.

    Progress is checkpointed under ``name`` in the schema's directory, and the next run resumes from there. After an
    interruption the last batch may be replayed with the same ID, so ``handler`` must be idempotent.
    """
    empty_df = create_empty_df(store.spark, stream.schema.toDDL())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so streaming state is updated once, however often the handler reads it. The union
        # rebinds it to the caller's session, because the stream's session has adaptive query execution disabled.
        handler(empty_df.union(materialize(batch_df)), batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.location}/{name}.progress")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
    )
    with _apply_default_settings(store.spark, STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set any unset session config keys, so a streaming query can copy them at startup."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
