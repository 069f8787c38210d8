"""Tests for the side outputs and rerun behaviour of the news and exposure jobs."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from exposurelink.jobs.exposures import (
    lay_out_by_day,
    propose_members,
    publish_daily_impact,
    quarantine_positions,
)
from exposurelink.jobs.monthly import (
    analyse_month,
    read_monthly_headlines,
    lay_out_by_month,
    read_monthly_analysis,
)
from exposurelink.jobs.news import (
    analyse_from_replies,
    analyse_with_phrases,
    load_phrase_scorer,
)
from exposurelink.jobs.replies import (
    validate_headline_replies,
    validate_match_replies,
    write_asset_requests,
    write_relevance_requests,
)
from exposurelink.jobs.uploads import load_uploads, trace_uploads
from exposurelink.operators.phrase_upkeep import suggest_phrases
from exposurelink.plans import news_sql
from exposurelink.sources.datasets import create_scratch_store
from exposurelink.sources.store import Store
from exposurelink.vocabulary import ASSET_CLASSES
from tests import awkward
from tests.awkward import ALPHA, BETA, IDLE
from tests.helpers import at, make_df, publish, collect_sorted_rows, run_sql, stopping

# The two prompts that produced the logged replies.
RELEVANCE_PROMPT = (
    "Classify this financial news headline as relevant (1) or not relevant (0) for market impact and risk management. "
    "Consider headlines relevant if they discuss: market movements, economic indicators, central bank actions, "
    "corporate earnings, geopolitical events, or financial sector developments. Respond with just 1 or 0:"
)
ASSET_PROMPT = (
    "Analyze this financial headline and identify which market exposure asset it most closely relates to. "
    "Choose from: Eurostoxx50, VSTOXX, Bund_Futures, DAX, CAC40, EUR_USD, Oil, iTraxx_Europe. "
    'If the headline does not clearly relate to any of these specific assets, respond with "None". '
    "Consider: Eurostoxx50/DAX/CAC40 for European equity indices, VSTOXX for volatility, Bund_Futures for German "
    "bonds, EUR_USD for currency, Oil for commodities, iTraxx_Europe for credit derivatives. Headline:"
)


@pytest.fixture
def tables(spark, awkward_dir):
    return create_scratch_store(spark, awkward_dir, *awkward.TABLES)


def read_batch_requests(spark, path):
    records = (json.loads(row.value) for row in spark.read.text(path).collect())
    return {record["custom_id"]: record["body"] for record in records}


def test_summary_tables_and_sql_view_match_published_rows(spark, tables):
    tables.publish("news_headlines_risk_analysis", spark.range(3))
    published = analyse_with_phrases(tables).collect()
    priority_counts = Counter(row.risk_priority for row in published)
    assert dict(collect_sorted_rows(tables.read("news_headlines_summary_stats"))) == {
        "Total Headlines": len(awkward.HEADLINES + awkward.BURST_HEADLINES),
        "Relevant Headlines": priority_counts["HIGH_PRIORITY"]
        + priority_counts["MEDIUM_PRIORITY"],
        "Headlines with Asset Mapping": priority_counts["HIGH_PRIORITY"],
    }
    relevance_counts = collect_sorted_rows(
        tables.read("news_headlines_relevance_stats"), "is_relevant", "count"
    )
    asset_counts = collect_sorted_rows(
        tables.read("news_headlines_asset_distribution"),
        "exposure_asset",
        "headline_count",
    )
    assert dict(relevance_counts) == Counter(row.is_relevant for row in published)
    assert dict(asset_counts) == Counter(
        row.exposure_asset for row in published if row.is_relevant
    )
    assert collect_sorted_rows(
        spark.sql("FROM news_headlines_scored")
    ) == collect_sorted_rows(tables.read("news_headlines_risk_analysis"))


def test_analysis_quarantines_invalid_replies(tables):
    analysis = analyse_from_replies(tables).collect()
    attempted = {reply[1] for reply in awkward.HEADLINE_REPLIES} - {None}
    unclassified = {
        row.headline
        for row in analysis
        if None in (row.is_relevant, row.exposure_asset)
    }
    quarantined = collect_sorted_rows(
        tables.read("news_headlines_reply_quarantine"), "headline", "reason"
    )
    assert [text for text, _ in quarantined] == sorted(unclassified & attempted) != []
    assert all(
        reason.startswith(("relevance: ", "asset: ")) for _, reason in quarantined
    )


@pytest.mark.parametrize(
    ("validate", "log", "raw"),
    [
        (validate_headline_replies, "headline_replies", "relevance_pred_raw"),
        (validate_match_replies, "match_replies", "reply"),
    ],
)
def test_each_reply_is_either_valid_or_quarantined_with_raw_text(
    tables, validate, log, raw
):
    validate(tables)
    logged_replies = dict(collect_sorted_rows(tables.read(log), "reply_id", raw))
    valid = collect_sorted_rows(tables.read(f"{log}_checked"), "reply_id")
    quarantined = collect_sorted_rows(
        tables.read(f"{log}_checked_quarantine"), "reply_id", raw
    )
    assert sorted(row[0] for row in valid + quarantined) == sorted(logged_replies)
    assert valid and quarantined and set(quarantined) <= set(logged_replies.items())


def test_request_files_contain_full_prompt_and_response_schema(spark, tables, tmp_path):
    write_relevance_requests(tables, f"{tmp_path}/relevance")
    bodies = read_batch_requests(spark, f"{tmp_path}/relevance")
    assert {custom_id: body["messages"] for custom_id, body in bodies.items()} == {
        str(headline_id): [{"role": "user", "content": f"{RELEVANCE_PROMPT} {text}"}]
        for headline_id, text, *_ in awkward.TABLES["news_headlines"]
        if text is not None
    }
    assert bodies["100"]["response_format"]["json_schema"]["schema"]["properties"][
        "relevant"
    ]["enum"] == ["0", "1"]

    requests = write_asset_requests(tables, f"{tmp_path}/asset")
    prompts = [
        (f"{ASSET_PROMPT} {text}",)
        for (text,) in collect_sorted_rows(requests, "headline")
    ]
    assert collect_sorted_rows(requests, "prompt") == prompts
    bodies = list(read_batch_requests(spark, f"{tmp_path}/asset").values())
    assert sorted((body["messages"][0]["content"],) for body in bodies) == prompts
    fields = bodies[0]["response_format"]["json_schema"]["schema"]["properties"]
    assert (bodies[0]["model"], fields["exposure_asset"]["enum"]) == (
        "small_model",
        list(ASSET_CLASSES),
    )


def test_monthly_runs_score_each_text_once_across_interruptions_and_reruns(
    tables, awkward_dir
):
    scorer = load_phrase_scorer(tables)
    scored_texts = []

    def spy_classifier(texts):
        scored_texts.extend(collect_sorted_rows(texts))
        return scorer(texts)

    analyse_month(tables, date(2025, 1, 1), spy_classifier)
    with stopping(Store, "publish_partition", call=2):
        analyse_month(tables, date(2025, 3, 1), spy_classifier)
    analyse_month(tables, date(2025, 3, 17), spy_classifier)
    analyse_month(tables, date(2025, 1, 1), spy_classifier)
    assert len(scored_texts) == len(set(scored_texts))
    assert collect_sorted_rows(read_monthly_analysis(tables)) == collect_sorted_rows(
        run_sql(awkward_dir, news_sql.RISK_ANALYSIS_INCREMENTAL)
    )


def test_daily_rerun_overwrites_only_its_partition(tables):
    day = date(2025, 3, 31)
    backfill = collect_sorted_rows(publish_daily_impact(tables))
    publish(
        tables, "member_exposures", [(1, "Northwind", BETA, "Oil", "Long", Decimal(5))]
    )
    other_day_rows = [row for row in backfill if row[0] != day]
    assert collect_sorted_rows(publish_daily_impact(tables, day)) == [
        *other_day_rows,
        (day, BETA, 1, 6, Decimal(5), 1.0),
    ]


def test_daily_run_prunes_other_partitions_of_date_partitioned_feed(tables):
    day = date(2025, 3, 31)
    backfill = collect_sorted_rows(publish_daily_impact(tables))
    other_day_files = [
        uri
        for uri in lay_out_by_day(tables).inputFiles()
        if f"news_date={day}" not in uri
    ]
    assert other_day_files
    # Corrupt the files in the other partitions so that reading any of them fails the test.
    for uri in other_day_files:
        Path(urlparse(uri).path).write_bytes(b"not Parquet")
    assert (
        collect_sorted_rows(
            publish_daily_impact(tables, day, feed="news_headlines_by_day")
        )
        == backfill
    )


def test_invalid_positions_are_quarantined_with_all_columns(tables):
    quarantine_positions(tables)
    assert (*awkward.POSITIONS[2], ["bad_type", "bad_value"]) in collect_sorted_rows(
        tables.read("member_exposures_quarantine")
    )


def test_uploads_are_traced_to_members_after_interrupted_run(tables, tmp_path):
    # The malformed lines are synthetic test data.
    files = {
        "headlines/monday + tuesday.csv": '\N{BOM}Headline,Relevant\r\n"Oil, up",1\r\nCrude down,\r\n"Unclosed,1\r\n',
        "exposures/desk.csv": f'"North, Wind",{ALPHA},crude oil,Long,1.5\nNorth,{ALPHA},Oil,Short,2\nNorth,{ALPHA},Oil',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(text.encode())
    with stopping(Store, "publish", call=2):
        trace_uploads(tables, str(tmp_path))
    impact = trace_uploads(tables, str(tmp_path))
    assert collect_sorted_rows(impact) == [
        ("Oil", ALPHA, "Northwind Trading Ltd", 2, 2, Decimal("3.5"))
    ]
    assert collect_sorted_rows(tables.read("headlines_quarantine")) == [
        ("monday + tuesday.csv", '"Unclosed,1')
    ]
    assert collect_sorted_rows(tables.read("exposures_quarantine")) == [
        ("desk.csv", f"North,{ALPHA},Oil")
    ]
    assert collect_sorted_rows(tables.read("headlines_risk_analysis"), "headline") == [
        ("Crude down",),
        ("Oil, up",),
    ]


def test_archived_line_with_embedded_newline_is_quarantined_as_one_record(
    tables, tmp_path
):
    for _ in range(2):
        loaded = load_uploads(
            tables, str(tmp_path), "headlines", "news", archive="upload_lines"
        )
    assert collect_sorted_rows(loaded).count(("007", "Oil rises", 1)) == 2
    assert ("007", '"Quoted\nbreak",1') in collect_sorted_rows(
        tables.read("news_quarantine")
    )


def test_archived_upload_supports_long_file_name(store, tmp_path):
    file_name = "é" * 246 + ".csv"
    publish(store, "upload_lines", [(file_name, 1, "headlines", "Oil rises,1")])
    loaded = load_uploads(
        store, str(tmp_path), "headlines", "news", archive="upload_lines"
    )
    assert collect_sorted_rows(loaded) == [(file_name, "Oil rises", 1)]


def test_monthly_run_prunes_partitions_and_scans_once(spark, tables, monkeypatch):
    news = [
        (i, f"Oil {i}", None, None, None, None, at(1, month=1 + i % 3))
        for i in range(30)
    ]
    publish(tables, "news_headlines", news)
    lay_out_by_month(tables)
    february_df = read_monthly_headlines(
        tables, date(2025, 2, 1), "news_headlines_by_month"
    )
    scan = february_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    scan.executeColumnar().count()
    assert [
        scan.metrics().apply(name).value()
        for name in ("numPartitions", "numOutputRows")
    ] == [1, 10]

    rows_read = spark.sparkContext.accumulator(0)
    original_read = Store.read
    count_rows_udf = F.udf(lambda text: rows_read.add(1) or text)

    def spy_read(store, table, columns=None):
        df = original_read(store, table, columns)
        return (
            df.withColumn("headline", count_rows_udf("headline"))
            if table.endswith("by_month")
            else df
        )

    monkeypatch.setattr(Store, "read", spy_read)
    analyse_month(
        tables,
        date(2025, 2, 1),
        load_phrase_scorer(tables),
        feed="news_headlines_by_month",
    )
    assert rows_read.value == read_monthly_analysis(tables).count() == 10


def test_each_suggested_phrase_covers_additional_headlines(spark, tables):
    texts = [
        f"{verb} big Rhine industrials index" for verb in ("Buy", "Sell", "Hold")
    ] + ["Xetra up", "Xetra down"]
    news = [(headline_id, text, 1, "DAX") for headline_id, text in enumerate(texts)] + [
        (9, "Up and down", 0)
    ]
    assert collect_sorted_rows(
        suggest_phrases(
            make_df(spark, "news_headlines", news), load_phrase_scorer(tables)
        )
    ) == [
        ("DAX", 1, "big rhine industrials index", 3, 3, 3, 1.0),
        ("DAX", 2, "xetra", 2, 2, 2, 1.0),
    ]


def test_orphan_position_is_matched_to_member_unless_ambiguous(tables):
    proposals = collect_sorted_rows(
        propose_members(tables),
        "exposure_id",
        "candidate_leis",
        "status",
        "lei",
        "score",
    )
    assert proposals[-3:] == [
        (13, [], "no_candidates", None, 0),
        (15, sorted([ALPHA, BETA]), "ambiguous", None, 4),
        (16, [IDLE], "matched", IDLE, 2),
    ]
