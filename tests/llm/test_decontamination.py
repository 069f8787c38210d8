"""Tests for contamination detection against a brute-force n-gram search. The benchmark items are synthetic."""

import re

import pytest

from exposurelink.llm import decontamination, queries, queries_sql
from exposurelink.llm.decontamination import find_contamination
from tests.helpers import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    documents,
    add_conflicting_columns,
)

QUESTION = "Which river runs through the old town of Varn, and why?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, QUESTION[6:]),
    (3, "Twenty-two éclairs"),
    (4, "?!"),
    (5, None),
]
BENCHMARK_ITEMS += [(None, "nameless item"), (6, "internationalise")]


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def brute_force_contamination(text):
    def tokenize(raw_text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (raw_text or "").encode().lower())

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("broadcast_bytes", [200, 1 << 20])
def test_matches_brute_force_with_single_or_multiple_broadcasts(
    spark, broadcast_bytes, monkeypatch
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rows = EDGE_CASE_ROWS + [
        (1, f"Café: {QUESTION.upper()} Then twenty two éclairs."),
        (2, "Which river runs through the old town of Varn"),
        (3, "and why? Twenty-two Éclairs"),
        (4, "a nameless_item"),
        (5, "internationalize"),
    ]
    actual = find_contamination(
        add_conflicting_columns(documents(spark, rows, 1)),
        benchmark(spark, BENCHMARK_ITEMS),
    ).toArrow()
    expected = [
        (doc_id, *brute_force_contamination(text), "mine") for doc_id, text in rows
    ]
    assert_rows_equal(
        collect_sorted_rows(actual, "doc_id", "n_words", "n_hit", "item_ids", "hits"),
        expected,
    )
    cleaned = {
        doc_id: clean_text
        for doc_id, text, clean_text in collect_sorted_rows(
            actual, "doc_id", "text", "clean_text"
        )
        if clean_text != text
    }
    assert cleaned == {1: "Café: ? Then .", 4: "a "}


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, QUESTION), (2, None)]), benchmark(spark, [])
    )
    assert collect_sorted_rows(result_df, "n_words", "contaminated", "clean_text") == [
        (0, False, None),
        (11, False, QUESTION),
    ]


def test_query_matches_reference_sql_and_scans_once(spark, sample_dir):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_tables_equal(
        result_df.toArrow(),
        run_corpus_sql(sample_dir, queries_sql.BENCHMARK_CONTAMINATION),
    )
    assert get_physical_plan(result_df).count("FileScan") == 1
