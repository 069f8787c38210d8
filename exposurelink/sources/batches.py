"""Sink tables for streaming micro-batches.

Each batch is written to its own ``batch_id`` partition. A batch replayed after a restart overwrites that
partition, so writes are idempotent, and the cost of a batch does not grow with the table.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exposurelink.sources.store import Store, quoted

# Compact an upsert table's log after this many batches to keep reads cheap.
BATCHES_PER_COMPACTION = 64


class AppendTable:
    """An append-only table with exactly-once writes per batch."""

    def __init__(self, store: Store, name: str, columns: str):
        self.store = store
        self.name = name
        self.columns = StructType.fromDDL(columns).names
        store.ensure_partitioned(name, f"{columns}, batch_id bigint", "batch_id")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the batch's rows to its partition."""
        self.store.publish_partition(
            self.name, rows.select(*self.columns), "batch_id", batch_id
        )

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return self.store.read(self.name).select(*self.columns)


class UpsertTable:
    """A table with one row per key: the upserted row with the greatest ``order`` values.

    ``name`` is a view over ``<name>_log``, which holds the upserted rows. A late-arriving older row
    therefore never overwrites a newer one.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        columns: str,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        self.store = store
        self.name = name
        self._keys = keys
        self._order = order
        self._log = AppendTable(store, f"{name}_log", columns)
        if not store.exists(name):
            store.publish_view(name, self._winners("true"))

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the batch's rows by appending them to the log, compacting it periodically."""
        self._log.append(rows, batch_id)
        if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
            self._compact(batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.store.read(self.name)

    def before(self, batch_id: int) -> DataFrame:
        """Return a snapshot of the table before ``batch_id``. Replaying that batch does not change the result."""
        return self.store.spark.sql(self._winners(f"batch_id < {batch_id:d}"))

    def _compact(self, batch_id: int) -> None:
        """Compact all batches before ``batch_id`` into one partition.

        ``batch_id`` itself is excluded because it may still be replayed. The view stays correct at every step.
        """
        log_table = self.store.name(self._log.name)
        target_batch_id = batch_id - 1
        self._log.append(self.before(batch_id), target_batch_id)
        for row in self.store.spark.sql(f"SHOW PARTITIONS {log_table}").collect():
            if int(row.partition.removeprefix("batch_id=")) < target_batch_id:
                self.store.forget_partition(self._log.name, row.partition)

    def _winners(self, condition: str) -> str:
        def format_columns(names: Sequence[str]) -> str:
            return ", ".join(map(quoted, names))

        value_columns = [name for name in self._log.columns if name not in self._keys]
        return f"""
            SELECT {format_columns(self._keys)}, winner.*
            FROM (
                SELECT {format_columns(self._keys)},
                       max_by(struct({format_columns(value_columns)}), struct({format_columns(self._order)})) AS winner
                FROM {self.store.name(self._log.name)}
                WHERE {condition}
                GROUP BY {format_columns(self._keys)}
            )"""


class SyncedTable:
    """A table with one row per ``id``, built from a register snapshot and kept in sync with its change feed.

    ``name`` merges the snapshot with the entries of ``<name>_changes`` that are newer than the snapshot's
    version. Deletes are kept as tombstones so that an older change cannot restore a deleted id.
    """

    def __init__(self, store: Store, name: str):
        self.store = store
        self.name = name
        self._changes = f"{name}_changes"

    def replace(
        self, rows: DataFrame, version: int | None = None, notes: Mapping | None = None
    ) -> DataFrame:
        """Publish a new snapshot with commit version ``version``, which defaults to the latest known version."""
        has_changes_table = self.store.exists(self._changes)
        if version is None:
            synced_version = (
                self.store.read(self._changes).agg(F.max("commit_version")).first()[0]
                if has_changes_table
                else None
            )
            version = max(
                {synced_version, self.store.notes(self.name).get("version")} - {None},
                default=None,
            )
        rows = rows.withColumn("commit_version", F.lit(version or 0).cast("bigint"))
        view = (
            partial(self._overlay, columns=rows.columns, version=version)
            if has_changes_table
            else None
        )
        return self.store.publish(
            self.name, rows, notes={**(notes or {}), "version": version}, view=view
        )

    def changes(self) -> UpsertTable:
        """Return the upsert table for changed rows, with their ``change_id`` and ``is_deleted``.

        A snapshot must already have been published.
        """
        df = self.store.read(self.name)
        schema_ddl = (
            f"{df.schema.toNullable().toDDL()}, change_id bigint, is_deleted boolean"
        )
        changes_table = UpsertTable(
            self.store,
            self._changes,
            schema_ddl,
            ["id"],
            ["commit_version", "change_id"],
        )
        version = self.store.notes(self.name)["version"]
        self.store.publish_view(
            self.name,
            self._overlay(self.store.rows_name(self.name), df.columns, version),
        )
        return changes_table

    def _overlay(
        self, snapshot_table: str, columns: Sequence[str], version: int | None
    ) -> str:
        select_list = ", ".join(map(quoted, columns))
        version_filter = "true" if version is None else f"commit_version > {version:d}"
        return f"""
            WITH later AS (SELECT * FROM {self.store.name(self._changes)} WHERE {version_filter})
            SELECT {select_list} FROM {snapshot_table} LEFT ANTI JOIN later USING (id)
            UNION ALL
            SELECT {select_list} FROM later WHERE NOT is_deleted"""
