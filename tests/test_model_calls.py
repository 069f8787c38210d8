"""Tests for model calls from executors. All models, replies and credentials here are fake."""

import io
import json
import os
from datetime import datetime
from urllib.error import HTTPError, URLError

import pytest
from pyspark import TaskContext

from exposurelink.jobs.hosted_news import analyse_with_model, resume_analysis
from exposurelink.jobs.indexes import refresh_embeddings
from exposurelink.jobs.resolution import resolve_with_models
from exposurelink.jobs.search import search_by_text
from exposurelink.operators.model_calls import (
    EmbeddingModel,
    LanguageModel,
    ModelOutageError,
    call_in_batches,
    score_relevance,
)
from exposurelink.sources.endpoints import Endpoint
from tests.helpers import (
    assert_rows_equal,
    at,
    make_df,
    publish,
    collect_sorted_rows,
    stopping,
)


def make_letter_count_model(calls, rejected_names=(), letters="aeo"):
    def embed(names):
        calls.add(len(names))
        if set(names) & set(rejected_names):
            raise OSError("refused")
        return [
            [float(name.lower().count(letter)) for letter in letters] for name in names
        ]

    return EmbeddingModel(embed, vector_size=3, batch_size=1, name=letters)


def make_asset_chat_model(calls):
    """Build a stub chat model that returns a headline's last word as its asset and marks only "Cake" irrelevant."""

    def chat(request):
        calls.add(1)
        last_word = request["messages"][0]["content"].rsplit(" ", 1)[1]
        if last_word == "Outage":
            raise OSError("overloaded")
        if (
            "relevant"
            in request["response_format"]["json_schema"]["schema"]["required"]
        ):
            return json.dumps({"relevant": "0" if last_word == "Cake" else "1"})
        return json.dumps({"exposure_asset": last_word})

    return LanguageModel(chat, threads=1)


def make_stub_endpoint(*responses, **options):
    pending_responses = list(responses)
    sent_requests = []

    def open_url(request, timeout):
        sent_requests.append(request)
        response = pending_responses.pop(0)
        if isinstance(response, Exception):
            raise response
        return io.BytesIO(json.dumps(response).encode())

    return (
        Endpoint(
            "https://models.example/v1/",
            "tiny",
            first_pause_seconds=0,
            open_url=open_url,
            **options
        ),
        sent_requests,
    )


def test_score_relevance_deduplicates_calls_and_records_errors_per_row(spark, hot_keys):
    calls = spark.sparkContext.accumulator(0)

    def scorer(text):
        calls.add(1)
        if text is None:
            raise ValueError("no text")
        return {"Oil": '{"relevant": 1}', "Cake": "Certainly not"}[text]

    news = make_df(
        spark,
        "id int, headline string",
        list(enumerate([None, "Cake", *["Oil"] * 100])),
    )
    scored = score_relevance(news, scorer)
    assert scored.count() == 102
    assert collect_sorted_rows(scored)[:3] == [
        (0, None, None, None, "Error occurred: no text"),
        (1, "Cake", "Certainly not", None, None),
        (2, "Oil", '{"relevant": 1}', 1, None),
    ]
    assert calls.value == 3


def test_call_in_batches_respects_batch_size_and_isolates_bad_inputs(spark):
    def call_model(batch):
        if 13 in batch:
            raise ValueError
        return [str(len(batch)) for value in batch if value != 77]

    df = spark.range(200)
    results = collect_sorted_rows(
        call_in_batches(df, df.id, call_model, "size", batch_size=8).drop("is_outage")
    )
    assert max(int(size or 0) for _, size, _ in results) == 8
    assert [row for row in results if row[2]] == [
        (13, None, "ValueError"),
        (77, None, "0 answers to 1 inputs"),
    ]


def test_batches_are_not_split_on_outage(spark):
    inputs_sent = spark.sparkContext.accumulator(0)

    def call_model(batch):
        inputs_sent.add(len(batch))
        raise HTTPError("", 503, "busy", {}, None)

    df = spark.range(2048)
    results = collect_sorted_rows(
        call_in_batches(df, df.id, call_model, "answer"), "error_text", "is_outage"
    )
    assert (results, inputs_sent.value) == (
        [("HTTP Error 503: busy", True)] * 2048,
        2048,
    )


def test_worker_crash_does_not_drop_or_duplicate_rows(spark):
    def call_model(batch):
        attempt = TaskContext.get().attemptNumber()
        if 150 in batch and attempt == 0:
            os._exit(1)
        return [str(attempt)] * len(batch)

    df = spark.range(200)
    results = collect_sorted_rows(
        call_in_batches(df, df.id, call_model, "attempt", batch_size=4)
    )
    assert [row[0] for row in results] == list(range(200))
    assert results[150] == (150, "1", None, False)


def test_asset_prompt_is_sent_only_for_relevant_headlines(spark, store):
    calls = spark.sparkContext.accumulator(0)
    texts = ["Oil", "Oil", "Gold", "None", "Cake", "Outage", None]
    publish(store, "news", [(text,) for text in texts], "Headline string")
    analysis = analyse_with_model(store, make_asset_chat_model(calls), "news")
    assert collect_sorted_rows(analysis.drop("analysis_timestamp")) == [
        (None, None, "N/A", "LOW_PRIORITY"),
        ("Cake", 0, "N/A", "LOW_PRIORITY"),
        ("Gold", 1, None, "LOW_PRIORITY"),
        ("None", 1, "None", "MEDIUM_PRIORITY"),
        *[("Oil", 1, "Oil", "HIGH_PRIORITY")] * 2,
        ("Outage", None, "N/A", "LOW_PRIORITY"),
    ]
    assert collect_sorted_rows(
        store.read("news_reply_quarantine"), "headline", "reason", "error_text"
    ) == [
        ("Gold", "asset: bad_value", None),
        ("Outage", "relevance: no_reply", "overloaded"),
    ]
    assert calls.value == 5 + 3


def test_interrupted_run_resumes_from_log_and_outage_preserves_published_tables(
    spark, store
):
    calls = spark.sparkContext.accumulator(0)
    relevant_reply = '{"relevant": "1"}'
    future_ts = datetime(2999, 1, 1)
    logged_replies = [
        (
            1,
            "Oil",
            "small_model",
            relevant_reply,
            '{"exposure_asset": "CAC40"}',
            None,
            at(1),
        )
    ]
    publish(
        store,
        "headline_replies",
        [
            *logged_replies,
            (2, "DAX", "small_model", relevant_reply, "cut o", None, future_ts),
        ],
    )
    publish(store, "news_headlines", list(enumerate(["Oil", "DAX", "VSTOXX", "Cake"])))
    with stopping(LanguageModel, "ask_asset"):
        resume_analysis(store, make_asset_chat_model(calls))
    resumed = collect_sorted_rows(
        resume_analysis(store, make_asset_chat_model(calls)),
        "headline",
        "exposure_asset",
        "prompts_sent",
    )
    assert resumed == [
        ("Cake", "N/A", 0),
        ("DAX", "DAX", 1),
        ("Oil", "CAC40", 0),
        ("VSTOXX", "VSTOXX", 1),
    ]
    assert (
        calls.value,
        store.read("headline_replies_log").select("reply_id").distinct().count(),
    ) == (4, 6)

    tables = ("news_headlines_risk_analysis", "news_headlines_summary_stats")
    before = [collect_sorted_rows(store.read(table)) for table in tables]
    assert dict(before[1])["Headlines with Asset Mapping"] == 3
    publish(store, "news_headlines", [(1, "Oil"), (2, "Outage")])
    with pytest.raises(ModelOutageError, match="overloaded"):
        analyse_with_model(store, make_asset_chat_model(calls))
    assert [collect_sorted_rows(store.read(table)) for table in tables] == before
    assert calls.value == 5


def test_refresh_embeds_only_new_changed_and_failed_names_unless_model_changes(
    spark, store
):
    calls = spark.sparkContext.accumulator(0)
    external_vector = [9.0, 9.0, 9.0]
    publish(
        store,
        "company_names",
        [
            (1, "Kept", external_vector),
            (2, "Old", external_vector),
            (3, "Gone", external_vector),
            (4, None, None),
        ],
    )
    changes = [
        (2, "Aa", "update_postimage"),
        (3, "Gone", "delete"),
        (5, "Aa", "insert"),
        (6, "Oe", "insert"),
    ]
    publish(
        store,
        "company_changes",
        [(change_id, *change, 1, at(1)) for change_id, change in enumerate(changes)],
    )
    first_run = collect_sorted_rows(
        refresh_embeddings(
            store, make_letter_count_model(calls, ["Oe"]), changes="company_changes"
        )
    )
    assert first_run == [
        (1, "Kept", [0, 1, 0], None),
        (2, "Aa", [2, 0, 0], None),
        (4, None, None, None),
        (5, "Aa", [2, 0, 0], None),
        (6, "Oe", None, "refused"),
    ]
    second_run = collect_sorted_rows(
        refresh_embeddings(
            store, make_letter_count_model(calls), changes="company_changes"
        )
    )
    assert (second_run, calls.value) == (
        [*first_run[:-1], (6, "Oe", [0, 1, 1], None)],
        3 + 1,
    )

    publish(store, "company_names", [(1, "Kept"), (2, "Ooo"), (7, "Ee")])
    without_change_feed = collect_sorted_rows(
        refresh_embeddings(store, make_letter_count_model(calls)), "id", "embedding"
    )
    assert (without_change_feed, calls.value) == (
        [(1, [0, 1, 0]), (2, [0, 0, 3]), (7, [0, 2, 0])],
        4 + 2,
    )
    with_new_model = collect_sorted_rows(
        refresh_embeddings(store, make_letter_count_model(calls, letters="eko")),
        "id",
        "embedding",
    )
    assert with_new_model == [(1, [1, 1, 0]), (2, [0, 0, 3]), (7, [2, 0, 0])]


def test_search_publishes_similarities_with_custom_key_and_reuses_index(spark, store):
    publish(
        store,
        "funds",
        [("B", "Aa"), ("A", "Aaa"), ("C", "Oo")],
        "code string, title string",
    )
    publish(
        store, "master_entities", list(enumerate(["Aaaeeee", None, "Xyz", "Secret"]))
    )
    embedder = make_letter_count_model(spark.sparkContext.accumulator(0), ["Secret"])
    index_files = []
    for _ in range(2):
        hits = search_by_text(
            store, embedder, register="funds", key="code", text="title", count=2
        )
        assert_rows_equal(
            collect_sorted_rows(hits),
            [(0, "Aaaeeee", "A", "Aaa", 0.6, 1), (0, "Aaaeeee", "B", "Aa", 0.6, 2)],
        )
        index_files.append(
            [
                store.read(table).inputFiles()
                for table in ("funds_embedded", "funds_embedded_cell_vectors")
            ]
        )
    assert index_files[0] == index_files[1]
    reasons = collect_sorted_rows(
        store.read("master_entities_hits_quarantine"), "request_id", "reason"
    )
    assert reasons == [
        (1, "no name"),
        (2, "the name has no usable vector"),
        (3, "refused"),
    ]


def test_resolves_raw_names_with_embedding_and_chat_models(spark, store):
    def chat(request):
        payload = json.loads("{" + request["messages"][0]["content"].split("{", 1)[1])
        best_match = {
            "Bananas": payload["candidates"][0],
            "Tea": "no_matching",
            "Moon": "Invented Ltd",
        }[payload["master_entity"]]
        return json.dumps(
            {"best_match": best_match, "score": 3, "justification": "Because"}
        )

    publish(
        store,
        "company_names",
        [(1, "Banana AG"), (2, "Cocoon Inc"), (3, "Green PLC")],
        "id bigint, name string",
    )
    requests = list(enumerate(["Bananas", "Tea", "Moon", "Crash", "Secret"]))
    publish(
        store,
        "master_entities",
        requests + requests,
        "request_id bigint, master_entity string",
    )
    embedder = make_letter_count_model(spark.sparkContext.accumulator(0), ["Secret"])
    resolved = resolve_with_models(store, embedder, LanguageModel(chat), candidates=2)
    assert collect_sorted_rows(
        resolved,
        "request_id",
        "status",
        "best_match",
        "company_id",
        "score",
        "justification",
    ) == [
        (0, "matched", "Banana AG", 1, 3, "Because"),
        (1, "no_matching", "no_matching", None, 3, "Because"),
        (2, "error", "error", None, 0, "Error occurred: not_a_candidate"),
        (3, "error", "error", None, 0, "Error occurred: 'Crash'"),
        (4, "error", "error", None, 0, "Error occurred: refused"),
    ]


def test_endpoint_retries_transient_failures(monkeypatch):
    monkeypatch.setenv("MODEL_TOKEN", "made-up-token")
    rate_limit_error = HTTPError("", 429, "", {}, None)
    response = {"choices": [{"message": {"content": "Yes"}}]}
    endpoint, sent_requests = make_stub_endpoint(
        rate_limit_error, URLError("reset"), response, token_variable="MODEL_TOKEN"
    )
    assert endpoint.chat({"messages": []}) == "Yes"
    assert [request.full_url for request in sent_requests] == [
        "https://models.example/v1/chat/completions"
    ] * 3
    assert json.loads(sent_requests[0].data) == {"model": "tiny", "messages": []}
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-token"


@pytest.mark.parametrize(("status", "attempts"), [(400, 1), (503, 4)])
def test_endpoint_raises_on_non_retryable_error_or_after_max_retries(status, attempts):
    endpoint, sent_requests = make_stub_endpoint(
        *[HTTPError("", status, "", {}, None)] * 9
    )
    with pytest.raises(HTTPError):
        endpoint.chat({})
    assert len(sent_requests) == attempts


def test_endpoint_returns_embeddings_in_input_order():
    endpoint, _ = make_stub_endpoint(
        {"data": [{"index": 1, "embedding": [2.0]}, {"index": 0, "embedding": [1.0]}]}
    )
    assert endpoint.embed(["first", "second"]) == [[1.0], [2.0]]
