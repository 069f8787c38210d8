"""Tests for the pipeline on a synthetic corpus with injected defects, and each stage on edge-case and empty input."""

import string

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from exposurelink.llm.corpus import read_table
from exposurelink.sources.datasets import dataset_path
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns

PASSAGE = prose("passage", 51)
ITEM = prose("item", 20)
CLEAN_DOCS = [(i, prose(i, 60 + 5 * i)) for i in range(100)]
JUNK_DOCS = [(100 + i, prose(-1 - i, 150).replace(" ", "$$$ ")) for i in range(20)]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[7][1]),
    (201, CLEAN_DOCS[8][1].replace(". ", ".  ")),
    (202, f"{prose(202, 150)}!{PASSAGE}"),
    (203, f"{PASSAGE}?{prose(203, 150)}"),
    (204, f"{prose(204, 150)} {ITEM}"),
]


def add_metadata_columns(df):
    null_string = F.lit(None).cast("string")
    return df.withColumns(
        {
            "lang": null_string,
            "source": null_string,
            "n_chars": F.length("text").cast("bigint"),
        }
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    quality_labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_DOCS + JUNK_DOCS
    ]
    add_metadata_columns(
        documents(spark, CLEAN_DOCS + JUNK_DOCS + INJECTED_DOCS)
    ).write.parquet(dataset_path(path, "documents"))
    make_df(spark, "doc_id bigint, quality int", quality_labels).write.parquet(
        dataset_path(path, "labels")
    )
    make_df(spark, "item_id bigint, text string", [(1, ITEM)]).write.parquet(
        dataset_path(path, "benchmark")
    )
    return path


def test_removes_injected_defects_and_packs_clean_documents_unchanged(spark, folder):
    retained_docs = CLEAN_DOCS + [
        (202, f"{prose(202, 150)}!"),
        (203, f"?{prose(203, 150)}"),
    ]
    expected_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, retained_docs), folder
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder), "doc_id", "ids"
    ) == collect_sorted_rows(expected_df, "doc_id", "ids")


def test_removes_duplicate_passages_over_fifty_words_regardless_of_word_length(
    spark, folder
):
    letters = " ".join(string.ascii_letters[:51])
    short_words = " ".join(f"w{i}" for i in range(51))
    fifty_words = " ".join(f"v{i}" for i in range(50))
    unchanged_rows = [(5, f"({fifty_words})"), (6, f"[{fifty_words}]")]
    rows = [
        (1, f"({letters})"),
        (2, f"[{letters}]"),
        (3, f"one {short_words} two"),
        (4, f"three!{short_words}?four"),
        *unchanged_rows,
    ]
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, rows), folder
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (1, "()"),
        (2, "[]"),
        (3, "one  two"),
        (4, "three!?four"),
        *unchanged_rows,
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_preserves_columns_of_edge_case_rows(spark, folder, name, stage):
    docs_df = add_conflicting_columns(
        add_metadata_columns(
            documents(spark, EDGE_CASE_ROWS + CLEAN_DOCS + JUNK_DOCS + INJECTED_DOCS)
        )
    )
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert len(CLEAN_DOCS) <= len(rows) < docs_df.count()
    assert all(
        set(row[5:]) == {"mine"} and (row.text is None or row.n_chars == len(row.text))
        for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, folder, name, stage):
    assert (
        stage(
            spark, read_table(spark, folder, "documents").filter("doc_id < 0"), folder
        ).collect()
        == []
    )
