"""Test that approximate aggregations stay within tolerance of the exact results."""

import math

import pytest

from exposurelink.plans import exposures, exposures_sql, news
from tests.helpers import collect_sorted_rows, run_sql


@pytest.fixture(params=["sf0.1", "awkward_dir", "empty_dir"])
def folder(request, data_root):
    return (
        request.getfixturevalue(request.param)
        if request.param.endswith("_dir")
        else str(data_root / request.param)
    )


def test_daily_and_total_distinct_headline_counts_are_within_tolerance(spark, folder):
    sql = """SELECT received_at::DATE, count(*), count(DISTINCT headline) FROM news_headlines
        GROUP BY ROLLUP (1) HAVING count(*) > 0"""
    estimated = collect_sorted_rows(news.scoring_volume_estimate(spark, folder))
    exact = collect_sorted_rows(run_sql(folder, sql))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.03
    )


def test_finds_frequent_headlines_and_excludes_rare_ones(spark, folder):
    sql = "SELECT headline, count(*) FROM news_headlines WHERE headline IS NOT NULL GROUP BY 1"
    counts = collect_sorted_rows(run_sql(folder, sql))
    total = sum(count for _, count in counts)
    assert collect_sorted_rows(news.frequent_headlines(spark, folder)) == [
        row for row in counts if row[1] >= 0.0015 * total
    ]


def test_quantiles_are_observed_exposures_within_rank_tolerance(spark, folder):
    sql = f"""SELECT asset_class, list(exposure_value ORDER BY exposure_value) FROM ({exposures_sql.EXPOSURE_BOOK})
        WHERE exposure_value IS NOT NULL GROUP BY 1"""
    exposures_by_class = dict(collect_sorted_rows(run_sql(folder, sql)))
    estimated = collect_sorted_rows(exposures.exposure_quantiles(spark, folder))
    assert [row[:2] for row in estimated] == [
        (asset_class, len(values)) for asset_class, values in exposures_by_class.items()
    ]
    for asset_class, count, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert (
                value
                in exposures_by_class[asset_class][max(min_rank - 1, 0) : max_rank]
            )
