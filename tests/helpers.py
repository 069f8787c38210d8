"""Helpers for building small test inputs and comparing results regardless of row order."""

import itertools
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from exposurelink.sources.datasets import SCHEMAS, dataset_path
from exposurelink.sources.workspace import get_checkpoint_dir


def at(day, hour=0, minute=0, month=1):
    return datetime(2025, month, day, hour, minute)


def make_arrow_table(columns, rows):
    """Build an Arrow table using a DDL schema or dataset name; missing trailing values are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(columns, columns)))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, columns, rows):
    return spark.createDataFrame(
        make_arrow_table(columns, rows), SCHEMAS.get(columns, columns)
    )


def write_datasets(folder, **tables):
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), dataset_path(folder, name)
        )
    return str(folder)


def publish(store, table, rows, columns=None):
    """Publish rows as a table in the store, defaulting to the schema of the dataset with the same name."""
    return store.publish(
        table, make_df(store.spark, columns or table, rows).coalesce(1)
    )


def write_stream_file(folder, dataset, rows):
    """Add one Parquet file to a streaming source directory."""
    Path(folder).mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(dataset, rows),
        f"{folder}/part-{len(list(Path(folder).iterdir()))}.parquet",
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as tuples, sorted with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_tables_equal(actual, expected):
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    assert_rows_equal(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_rows_equal(actual, expected):
    pairs = zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key))
    assert [pair for pair in pairs if not _is_close(*pair)][:3] == []
    assert len(actual) == len(expected)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


@contextmanager
def stopping(owner, method, call=1, afterwards=False):
    """Inject a crash just before or after the given call of a method, and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with patch.object(owner, method, inject_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_physical_plan(df):
    """Return the physical plan as text; after an action on ``df``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _column_types(table):
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 9))
    return (0,) if value is None else (1, value)


def _is_close(left, right):
    if left == right:
        return True
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return False


def list_checkpoint_dirs(spark):
    """Return the checkpoint directories of the intermediate results currently on disk."""
    get_checkpoint_dir(spark)
    return set(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).iterdir()
    )
