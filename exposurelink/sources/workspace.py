"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# A DataFrame created while this is enabled deletes its shuffle files as soon as it has been computed.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setting_lock = threading.Lock()

_intermediates: ContextVar[list["Temporary"]] = ContextVar("intermediates")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="exposurelink-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame, keep_layout: bool = False) -> DataFrame:
    """Checkpoint ``rows`` eagerly so that downstream steps and retries do not recompute them.

    Upstream shuffle files are no longer needed and are deleted without waiting for garbage collection.
    With ``keep_layout``, downstream plans can reuse the partitioning and sort order. Adaptive query execution
    would hide both, so it is disabled while the query is planned.
    """
    return Temporary(rows, keep_layout).rows


class Temporary:
    """A checkpointed DataFrame, ``rows``, whose files can be deleted without waiting for garbage collection."""

    def __init__(self, rows: DataFrame, keep_layout: bool = False):
        spark = rows.sparkSession
        get_checkpoint_dir(spark)
        with _override_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            rows = rows.select("*")
        if keep_layout:
            with _override_setting(spark, "spark.sql.adaptive.enabled", "false"):
                rows._jdf.queryExecution().executedPlan()
        self.rows = rows.checkpoint()
        _intermediates.get([]).append(self)

    def release(self) -> None:
        """Delete this checkpoint's files. Any derived results that are still needed must be materialized first."""
        sc = self.rows.sparkSession.sparkContext
        checkpoint_uri = (
            self.rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        checkpoint_path = sc._jvm.org.apache.hadoop.fs.Path(checkpoint_uri)
        checkpoint_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            checkpoint_path, True
        )


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """On successful exit, delete the checkpoints that this thread created within the block.

    Intended for jobs that return published tables.
    """
    checkpoints: list[Temporary] = []
    token = _intermediates.set(checkpoints)
    try:
        yield
    finally:
        _intermediates.reset(token)
    for checkpoint in checkpoints:
        checkpoint.release()


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _setting_lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)
