"""Read and publish the tables of a catalog schema.

Data is always written to a new directory first, which is registered as an external table ``<name>__<version>``. The
published name is a view that is then switched to that table atomically, even if the columns change. Readers therefore
never see partial or missing results, a job can read the table it replaces, and an interrupted job is safe to rerun.
This module never deletes files; superseded directories are left to the schema's retention policy.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exposurelink.sources.workspace import run_concurrently, get_checkpoint_dir

_NARROW_INTEGERS = ("tinyint", "smallint", "int")


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing from a table or has the wrong type."""


def quoted(*parts: str) -> str:
    """Return a dotted SQL identifier with each part quoted and escaped for safe interpolation."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def generate_run_name() -> str:
    """Generate a unique run directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


@dataclass(frozen=True)
class Store:
    """Read and write access to the tables under ``catalog.schema``."""

    spark: SparkSession
    catalog: str
    schema: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty schema in the checkpoint directory."""
        schema = f"exposurelink_{uuid4().hex}"
        spark.sql(
            f"CREATE SCHEMA {quoted('spark_catalog', schema)} LOCATION :folder",
            {"folder": f"{get_checkpoint_dir(spark)}/{schema}"},
        )
        return cls(spark, "spark_catalog", schema)

    @cached_property
    def location(self) -> str:
        """The schema's storage location."""
        return self.spark.catalog.getDatabase(
            quoted(self.catalog, self.schema)
        ).locationUri

    def name(self, table: str) -> str:
        """Return the table's fully qualified name."""
        return quoted(self.catalog, self.schema, table)

    def new_folder(self, label: str) -> str:
        """Return a unique run directory path under the schema's location."""
        return f"{self.location}/{label}.runs/{generate_run_name()}"

    def exists(self, table: str) -> bool:
        """Return whether the table or view exists, first completing any interrupted ``_take_over``."""
        if self.spark.catalog.tableExists(self.name(table)):
            return True
        staging_view = self.name(f"{table}__incoming")
        if is_staged := self.spark.catalog.tableExists(staging_view):
            self.spark.sql(
                f"ALTER VIEW {staging_view} RENAME TO {quoted(self.schema, table)}"
            )
        return is_staged

    def read(self, table: str, columns: str | None = None) -> DataFrame:
        """Read the table. If ``columns`` gives a DDL schema, validate and select only those columns.

        Narrower integer types are upcast where a bigint is expected.
        """
        df = self.spark.table(self.name(table))
        if columns is None:
            return df
        actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(columns)
        }
        mismatches = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype
            and not (dtype == "bigint" and actual_types.get(name) in _NARROW_INTEGERS)
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name(table)}: {'; '.join(mismatches)}")
        return df.select(
            *(
                name if actual_types[name] == dtype else F.col(name).cast(dtype)
                for name, dtype in expected_types.items()
            )
        )

    def notes(self, table: str) -> dict:
        """Return the metadata published with the table, or an empty dict if the metadata or table is missing."""
        versioned_table = _parse_table_version(table, self._details(table))
        return (
            json.loads(self._details(versioned_table).get("Comment") or "{}")
            if versioned_table
            else {}
        )

    def rows_name(self, table: str) -> str:
        """Return the fully qualified name of the table backing a published name."""
        return self.name(_parse_table_version(table, self._details(table)) or table)

    def attach(
        self,
        table: str,
        path: str,
        columns: str,
        partition_by: str | None = None,
        comment: str = "",
    ) -> None:
        """Register existing Parquet files as an external table."""
        partition_clause = (
            f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({columns}) USING parquet {partition_clause} LOCATION :path COMMENT :comment",
            {"path": path, "comment": comment},
        )

    def publish(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        notes: Mapping | None = None,
        view: Callable[[str], str] | None = None,
    ) -> DataFrame:
        """Atomically replace the table's data, schema and ``notes`` metadata, and return the published rows.

        ``view``, if given, builds the view's query from the fully qualified name of the new backing table.
        """
        path = self.new_folder(table)
        df.write.parquet(path, partitionBy=partition_by)
        self._point(table, path, df, partition_by, notes, view)
        return self.read(table).select(*map(quoted, df.columns))

    def publish_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Publish independent tables concurrently and return the published DataFrames in the given order."""
        return run_concurrently(
            self.spark, *(partial(self.publish, *table) for table in tables.items())
        )

    def publish_with_quarantine(
        self,
        table: str,
        df: DataFrame,
        is_valid: Column,
        good: Sequence[str],
        bad: Sequence[str],
    ) -> tuple[DataFrame, DataFrame]:
        """Write valid rows to ``table`` and the rest to ``<table>_quarantine``, in one pass over the input.

        ``good`` and ``bad`` name the columns of the two tables, which are returned in that order.
        """
        is_valid = F.coalesce(is_valid, F.lit(False))
        path = self.new_folder(table)
        df.select(
            *(name for name in good if name in bad),
            *(
                F.when(is_valid, F.col(name)).alias(name)
                for name in good
                if name not in bad
            ),
            *(
                F.when(~is_valid, F.col(name)).alias(name)
                for name in bad
                if name not in good
            ),
            is_valid.alias("accepted"),
        ).write.parquet(path, partitionBy="accepted")
        self._point(f"{table}_quarantine", f"{path}/accepted=false", df.select(*bad))
        self._point(table, f"{path}/accepted=true", df.select(*good))
        return self.read(table), self.read(f"{table}_quarantine")

    def ensure_partitioned(self, table: str, columns: str, partition_by: str) -> None:
        """Create an empty partitioned table if it does not exist."""
        if not self.exists(table):
            self.attach(table, self.new_folder(table), columns, partition_by)

    def publish_partition(
        self, table: str, df: DataFrame, column: str, value: int | date
    ) -> None:
        """Overwrite the partition ``column = value`` with ``df``, leaving other partitions unchanged."""
        path = self.new_folder(table)
        df.drop(column).write.parquet(path)
        if not self.exists(table):
            self.publish(table, df.withColumn(column, F.lit(value)).limit(0), column)
        alter_table = f"ALTER TABLE {self.rows_name(table)}"
        partition_clause = f"PARTITION ({quoted(column)} = :value)"
        sql_args = {"value": value, "folder": path}
        self.spark.sql(
            f"{alter_table} ADD IF NOT EXISTS {partition_clause} LOCATION :folder",
            sql_args,
        )
        self.spark.sql(
            f"{alter_table} {partition_clause} SET LOCATION :folder", sql_args
        )

    def forget_partition(self, table: str, partition_spec: str) -> None:
        """Drop a partition, given as ``column=value``, from an external table without deleting its files."""
        if self._details(table).get("Type") == "EXTERNAL":
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} DROP PARTITION ({partition_spec})"
            )

    def publish_view(self, view: str, query: str) -> None:
        """Create a view for ``query``, replacing any existing view or table with that name."""
        self._show(view, query, self._details(view).get("Type"))

    def _show(self, view: str, query: str, table_type: str | None) -> None:
        if table_type in (None, "VIEW"):
            self.spark.sql(
                f"{'ALTER' if table_type else 'CREATE'} VIEW {self.name(view)} AS {query}"
            )
        else:
            self._take_over(view, query)

    def _point(
        self,
        table: str,
        path: str,
        schema_df: DataFrame,
        partition_by: str | None = None,
        notes: Mapping | None = None,
        view: Callable[[str], str] | None = None,
    ) -> None:
        """Point the published name at the data in ``path``."""
        details = self._details(table)
        is_unpartitioned_parquet = (
            details.get("Provider") == "parquet"
            and "# Partition Information" not in details
        )
        if (
            is_unpartitioned_parquet
            and not (partition_by or notes or view)
            and self._extend_in_place(table, path, schema_df)
        ):
            return
        versioned_table = f"{table}__{uuid4().hex[:12]}"
        self.attach(
            versioned_table,
            path,
            _schema_ddl(schema_df),
            partition_by,
            json.dumps(notes or {}),
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(self.name(versioned_table))
        query = (
            view(self.name(versioned_table))
            if view
            else f"SELECT * FROM {self.name(versioned_table)}"
        )
        self._show(table, query, details.get("Type"))
        previous_table = _parse_table_version(table, details)
        if previous_table and self._details(previous_table).get("Type") == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.name(previous_table)}")

    def _extend_in_place(self, table: str, path: str, schema_df: DataFrame) -> bool:
        """Point a Parquet table created outside the store at ``path`` if any schema change is additive.

        The table stays readable throughout. Return whether it was updated.
        """
        existing_df = self.read(table)
        if not set(existing_df.dtypes) <= set(schema_df.dtypes):
            return False
        if new_columns_ddl := _schema_ddl(schema_df.drop(*existing_df.columns)):
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD COLUMNS ({new_columns_ddl})"
            )
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} SET LOCATION :folder", {"folder": path}
        )
        return True

    def _take_over(self, table: str, query: str) -> None:
        """Replace a table created outside the store with a view, keeping the table under a backup name.

        Dropping a managed table would delete its files. No catalog can swap a table for a view atomically, so the
        view is staged under a temporary name, from which ``exists`` recovers it after an interruption.
        """
        self.publish_view(f"{table}__incoming", query)
        backup_name = quoted(self.schema, f"{table}_replaced_{uuid4().hex[:8]}")
        self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {backup_name}")
        self.exists(table)

    def _details(self, table: str) -> dict[str, str]:
        """Return the catalog metadata for a table or view, or an empty dict if it does not exist."""
        if not self.exists(table):
            return {}
        description = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name(table)}"
        ).collect()
        return {row.col_name: row.data_type for row in description}


def _parse_table_version(table: str, details: Mapping[str, str]) -> str | None:
    match = re.search(
        rf"`({re.escape(table)}__[0-9a-f]{{12}})`",
        details.get("View Text", ""),
        re.IGNORECASE,
    )
    return match and match[1]


def _schema_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
