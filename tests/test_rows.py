"""Tests for row selection, ranking and numbering."""

import random

from pyspark.sql import functions as F

from exposurelink.functions.measures import percentage
from exposurelink.operators.rows import (
    latest,
    with_global_row_number,
    preview,
    top_k_per_group,
)
from tests.helpers import make_df, get_physical_plan, collect_sorted_rows, settings


def test_global_row_numbers_follow_sort_order_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "", "hot", "hot", "Z", "é", "😀", "￮"]), row_id)
        for row_id in range(2000)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(
            make_df(spark, "text string, id int", rows), ["text", "id"], "place"
        )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or "", row[1])
    )
    assert collect_sorted_rows(numbered_df, "place", "text", "id") == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]


def test_latest_row_is_kept_even_if_value_is_null(spark):
    df = make_df(
        spark,
        "key int, version int, value string",
        [(1, 1, "old"), (1, 2, None), (None, 1, "keyless")],
    )
    assert collect_sorted_rows(latest(df, ["key"], ["version"])) == [
        (None, 1, "keyless"),
        (1, 2, None),
    ]


def test_top_k_applies_partial_group_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(1000).withColumn("key", F.col("id") % 2), ["key"], [F.desc("id")], 2
    )
    assert "Partial" in next(
        line
        for line in get_physical_plan(top_k_df).split("Exchange")[-1].splitlines()
        if "GroupLimit" in line
    )
    assert collect_sorted_rows(top_k_df, "key", "rank", "id") == [
        (0, 1, 998),
        (0, 2, 996),
        (1, 1, 999),
        (1, 2, 997),
    ]


def test_preview_returns_distinct_ids_despite_many_duplicates(spark):
    df = make_df(spark, "id int", [(None,), *[(1,)] * 500, (9,), (4,), (7,)])
    assert collect_sorted_rows(preview(df, "id", 3)) == [(1,), (4,), (7,)]


def test_percentage_rounds_half_up(spark):
    counts_df = make_df(
        spark,
        "part bigint, whole bigint",
        [(41, 4000), (1, 3), (10**13, 10**13), (0, 7)],
    )
    percentages = collect_sorted_rows(
        counts_df.select(percentage(F.col("part"), F.col("whole")))
    )
    assert [str(value) for (value,) in percentages] == [
        "0.00",
        "1.03",
        "33.33",
        "100.00",
    ]
