"""Test the lattice against brute-force segmentation, and both scores against a pure Python reference."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from exposurelink.llm import language_model, lattice, queries, queries_sql
from exposurelink.llm.corpus import in_fold, read_table, get_tokenizer_path
from exposurelink.llm.language_model import Vocabulary, fit_language_model
from exposurelink.llm.lattice import Lattice
from tests.helpers import assert_rows_equal, assert_tables_equal, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    run_corpus_sql,
    documents,
    prose,
    add_conflicting_columns,
)

PIECE_SCORES = {
    "▁": -2,
    "▁a": -3,
    "a": -2,
    "b": -2.5,
    "ab": -3,
    "ba": -4,
    "aba": -3.5,
    "é": -5,
    "a▁": -1,
    "xx": -4,
}
VOCABULARY = Vocabulary.from_scores(PIECE_SCORES | dict.fromkeys(SYLLABLES, -4.0))
PIECE_IDS = {piece: piece_id for piece_id, piece in enumerate(VOCABULARY.pieces)}


def enumerate_segmentations(data):
    if not data:
        yield []
    for size in range(1, len(data) + 1):
        if data[:size] in PIECE_IDS:
            yield from (
                [PIECE_IDS[data[:size]], *rest]
                for rest in enumerate_segmentations(data[size:])
            )


def log_marginal(word, log_probabilities):
    data, forward_scores = b" " + word, [0.0]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(end - 3, 0), end)
            if data[start:end] in PIECE_IDS
        ]
        path_scores = [
            forward_scores[start] + log_probabilities[PIECE_IDS[data[start:end]]]
            for start in starts
        ]
        forward_scores.append(np.logaddexp.reduce(path_scores))
    return forward_scores[-1]


@pytest.mark.parametrize("lockstep", [2, 64])
def test_marginals_and_expected_counts_match_brute_force(lockstep, monkeypatch):
    monkeypatch.setattr(lattice, "_LOCKSTEP_BYTES", lockstep)
    frequencies = {b"abababa": 3, b"a": 1, "béa".encode(): 2, b"\xff?": 5}
    marginals = []
    expected_counts = np.zeros(len(PIECE_IDS))
    for word, frequency in frequencies.items():
        paths = [
            (path, VOCABULARY.probabilities[path].prod())
            for path in enumerate_segmentations(b" " + word)
        ]
        marginals.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            np.add.at(expected_counts, path, frequency * probability / marginals[-1])
    word_lattice = Lattice(
        pa.array(frequencies), VOCABULARY.trie, np.log(VOCABULARY.probabilities)
    )
    assert word_lattice.log_marginals() == pytest.approx(np.log(marginals))
    assert word_lattice.expected_counts(
        np.array(list(frequencies.values()))
    ) == pytest.approx(expected_counts)


@pytest.mark.parametrize("broadcast_bytes", [0, 3000])
def test_edge_case_scores_are_independent_of_broadcast_size(
    spark, hot_keys, broadcast_bytes, monkeypatch
):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS_BYTES", broadcast_bytes)
    train_rows = [(doc_id, prose(doc_id, 60)) for doc_id in range(30)] + EDGE_CASE_ROWS[
        :9
    ]
    model = fit_language_model(
        add_conflicting_columns(documents(spark, train_rows)), VOCABULARY, rounds=1
    )
    assert np.exp(model.log_probabilities).sum() + math.exp(
        model.log_end
    ) == pytest.approx(1)

    train_counts = Counter(
        token
        for _, text in train_rows
        for token in [*(text or "").encode().lower().split(), "end"]
    )
    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        words = (text or "").encode().lower().split()
        token_counts = [train_counts[token] for token in [*words, "end"]]
        score = sum(
            count * log_marginal(word, model.log_probabilities)
            for word, count in Counter(words).items()
        )
        baseline = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                baseline,
                (score + model.log_end) / math.log(10),
            )
        )
    assert_rows_equal(
        collect_sorted_rows(
            model.score(add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
        ),
        expected,
    )


def test_empty_training_set_falls_back_to_vocabulary_scores(spark):
    model = fit_language_model(documents(spark, []), VOCABULARY, rounds=1)
    [(_, token_count, known_count, _, score)] = collect_sorted_rows(
        model.score(documents(spark, [(1, "aba")]))
    )
    assert (token_count, known_count) == (2, 0) and -10 < score < 0
    assert model.score(documents(spark, [])).collect() == []


def test_query_matches_sql_and_training_improves_holdout_score(spark, sample_dir):
    scores_df = queries.language_model_scores(spark, sample_dir)
    expected = run_corpus_sql(sample_dir, queries_sql.WORD_BASELINE)
    assert_tables_equal(scores_df.toArrow().select(expected.column_names), expected)
    corpus_df = read_table(spark, sample_dir, "documents")
    is_held_out = in_fold(*queries.LANGUAGE_MODEL_HOLDOUT)
    vocabulary = Vocabulary.load(get_tokenizer_path(queries.SCORING_VOCABULARY))
    unadapted_model = fit_language_model(
        corpus_df.filter(~is_held_out), vocabulary, rounds=0
    )
    unadapted_score = (
        unadapted_model.score(corpus_df.filter(is_held_out))
        .agg(F.sum("score"))
        .first()[0]
    )
    assert (
        0.7 * unadapted_score
        < scores_df.filter("held_out").agg(F.sum("score")).first()[0]
        < 0
    )
