"""Test the command-line interface."""

from datetime import date

import pytest

from exposurelink.cli import main
from exposurelink.commands import JOBS
from exposurelink.plans import exposures_sql
from exposurelink.plans.listing import QUERIES
from exposurelink.sources.datasets import create_scratch_store
from tests.helpers import collect_sorted_rows, run_sql


def test_lists_every_query_with_description(capsys):
    main(["queries"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_help_lists_options_for_every_job(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([job.__name__.replace("_", "-"), "--help"])
        assert "--schema" in capsys.readouterr().out


def test_query_writes_parquet_to_output_dir(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "exposure_book",
            "--data",
            awkward_dir,
            "--output",
            f"{tmp_path}/book",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/book")
    ) == collect_sorted_rows(run_sql(awkward_dir, exposures_sql.EXPOSURE_BOOK))


def test_job_runs_on_given_schema_with_typed_options(spark, awkward_dir):
    store = create_scratch_store(spark, awkward_dir, "news_headlines", "asset_phrases")
    main(["analyse-month", "--schema", store.schema, "--month", "2025-01-01"])
    assert set(
        collect_sorted_rows(
            store.read("news_headlines_monthly_risk_analysis"), "run_month"
        )
    ) == {(date(2025, 1, 1),)}
