"""Test that skew-aware joins match plain joins and produce balanced partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from exposurelink.operators import joins
from exposurelink.operators.joins import (
    DimensionTable,
    PrepartitionedTable,
    salted_join,
    tiles,
)
from tests.helpers import make_df, get_physical_plan, collect_sorted_rows, settings

EVENTS = [(i, ["hot", None, f"key{i % 50}"][i % 3]) for i in range(900)]
DETAILS = [
    ("hot", 1),
    ("hot", 2),
    (None, 3),
    ("unused", 4),
    *((f"key{i}", i) for i in range(25)),
]


def dimension_join(facts, table, *arguments):
    return DimensionTable(table).join(facts, *arguments)


@pytest.fixture
def events(spark):
    return make_df(spark, "id bigint, key string", EVENTS)


@pytest.fixture
def details(spark):
    return make_df(spark, "key string, value int", DETAILS)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [salted_join, dimension_join])
def test_result_matches_plain_join(hot_keys, events, details, join, how):
    assert collect_sorted_rows(
        join(events, details, "key", ["id"], how)
    ) == collect_sorted_rows(events.join(details, "key", how))


def test_salted_join_preserves_rows_with_unrepresentative_sample(
    spark, hot_keys, events, details
):
    biased_sample_df = make_df(spark, "key string", [("key2",)] * 500)
    joined_df = salted_join(
        events, details, "key", ["id"], sample_from=biased_sample_df
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        events.join(details, "key")
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(900_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    )
    dimension_df = spark.range(-1, 5000).toDF("key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_join_conf):
        partition_sizes = dict(
            salted_join(facts_df, dimension_df, "key", ["id"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(partition_sizes.values()) == 900_000
    assert max(partition_sizes.values()) < 100_000


def test_dimension_is_broadcast_only_below_size_threshold(
    spark, monkeypatch, events, details
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            dimension_join(events, details, "key", ["id"])
        )
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
        assert "BroadcastHashJoin" not in get_physical_plan(
            dimension_join(events, details, "key", ["id"])
        )


def test_two_sided_skew_joins_each_pair_once_in_bounded_tiles(hot_keys, events):
    other_df = events.toDF("other_id", "key")
    left_df, right_df, join_keys = tiles(events, other_df, "key", ("id", "other_id"))
    assert collect_sorted_rows(
        left_df.join(right_df, join_keys), "id", "other_id"
    ) == collect_sorted_rows(events.join(other_df, "key"), "id", "other_id")
    for df in (left_df, right_df):
        assert (
            max(Counter(collect_sorted_rows(df, *join_keys)).values())
            < 2 * joins.ROWS_PER_TILE_SIDE
        )


def test_prepartitioned_table_joins_each_pair_once_in_bounded_tiles(hot_keys, events):
    other_df = events.toDF("other_id", "key")
    left_df, right_df, join_keys = PrepartitionedTable(
        other_df, "key", "other_id", other_df, 20
    ).tiles(events, "id")
    joined_df = left_df.dropna().join(right_df.drop("key"), join_keys)
    assert collect_sorted_rows(joined_df, "id", "other_id") == collect_sorted_rows(
        events.join(other_df, "key"), "id", "other_id"
    )
    for df in (left_df, right_df):
        assert df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 2 * 20


@pytest.mark.parametrize("rows_per_side", [20, 1000])
def test_prepartitioned_table_needs_no_extra_shuffle_or_sort(
    spark, hot_keys, events, details, rows_per_side
):
    left_df, right_df, join_keys = PrepartitionedTable(
        events, "key", "id", events, rows_per_side
    ).tiles(details.dropna(), "value")
    cogrouped = left_df.groupBy(*join_keys).cogroup(right_df.groupBy(*join_keys))
    joined_df = cogrouped.applyInPandas(
        lambda left_pdf, right_pdf: left_pdf.merge(right_pdf, on="key")[
            ["id", "value"]
        ],
        "id bigint, value int",
    )
    assert (
        get_physical_plan(joined_df).count("Exchange hashpartitioning"),
        get_physical_plan(joined_df).count("Sort ["),
    ) == (1, 1)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        events.join(details, "key"), "id", "value"
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
