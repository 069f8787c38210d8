"""Ingest uploaded CSV files and run the pipeline that identifies members affected by the news."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurelink.jobs.exposures import read_holdings
from exposurelink.jobs.news import load_phrase_scorer, publish_risk_analysis
from exposurelink.operators.impact import get_affected_holdings
from exposurelink.sources.store import Store, generate_run_name
from exposurelink.sources.uploads import (
    EXPOSURES,
    FORMATS,
    HEADLINES,
    parse_lines,
    read_lines,
    restore_files,
)
from exposurelink.sources.workspace import run_concurrently
from exposurelink.vocabulary import HIGH_PRIORITY


def load_uploads(
    store: Store, folder: str, dataset: str, table: str, archive: str | None = None
) -> DataFrame:
    """Overwrite ``table`` with the valid lines from the folder's files; write the rest to ``<table>_quarantine``.

    ``dataset`` is 'exposures' or 'headlines'. If the uploads are stored one row per line in the ``archive``
    table, they are first restored as files in a new subfolder of ``folder``.
    """
    upload_format = FORMATS[dataset]
    if archive is None:
        lines_df = read_lines(store.spark, folder)
    else:
        archive_df = store.read(
            archive, "file_name string, dataset string, line_text string"
        )
        lines_df = restore_files(
            archive_df.filter(F.col("dataset") == dataset).drop("dataset"),
            f"{folder}/{generate_run_name()}",
        )
    valid_df, _ = store.publish_with_quarantine(
        table,
        parse_lines(lines_df, upload_format),
        F.col("is_good"),
        good=["file_name", *upload_format.columns],
        bad=["file_name", "line_text"],
    )
    return valid_df


def trace_uploads(
    store: Store,
    folder: str,
    phrases: str = "asset_phrases",
    members: str = "clearing_members",
    archive: str | None = None,
) -> DataFrame:
    """Load ``folder/headlines`` and ``folder/exposures``, classify the news and publish ``member_impact``.

    Also publishes ``headlines``, ``exposures``, their quarantine tables and ``headlines_risk_analysis``. Every
    step overwrites its tables, so an interrupted run is safe to retry. See ``load_uploads`` for
    ``archive``.
    """
    load_tasks = (
        partial(load_uploads, store, f"{folder}/{name}", name, name, archive)
        for name in FORMATS
    )
    run_concurrently(store.spark, *load_tasks)
    news_df = publish_risk_analysis(
        store, HEADLINES.dataset, load_phrase_scorer(store, phrases)
    )
    holdings_df = read_holdings(store, EXPOSURES.dataset, members, phrases)
    return store.publish(
        "member_impact",
        get_affected_holdings(
            news_df.filter(F.col("risk_priority") == HIGH_PRIORITY), holdings_df
        ),
    )
