"""Tests for matching dictionary entries in tokenized text."""

import pytest

from exposurelink.operators import joins, sequences
from exposurelink.operators.sequences import find_sequences
from tests.helpers import make_df, collect_sorted_rows

TEXTS = [
    (text_id, [f"w{(text_id + position) % 300}" for position in range(40)])
    for text_id in range(200)
] + [(-1, [])]
ENTRIES = ["w5", "w5 w6", "w50 w51 w52", *(f"w{i} bank" for i in range(300))]
EXPECTED_MATCHES = sorted(
    (text_id, entry)
    for text_id, tokens in TEXTS
    for entry in ENTRIES
    if f" {entry} " in f" {' '.join(tokens)} "
)


@pytest.fixture
def search(spark, hot_keys):
    texts_df = make_df(
        spark, "id bigint, tokens array<string>", [*TEXTS, TEXTS[0], (-2, None)]
    )
    dictionary_df = make_df(
        spark, "entry string", [(entry,) for entry in [*ENTRIES, None]]
    )
    return lambda: collect_sorted_rows(
        find_sequences(texts_df, "id", dictionary_df, "entry"), "id", "entry"
    )


def test_most_non_matches_are_filtered_before_large_dictionary_join(
    monkeypatch, search
):
    join_input_counts = []
    original_salted_join = joins.salted_join

    def salted_join_spy(df, *args):
        join_input_counts.append(df.count())
        return original_salted_join(df, *args)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    assert search() == EXPECTED_MATCHES
    assert len(EXPECTED_MATCHES) <= sum(join_input_counts) < 2 * len(EXPECTED_MATCHES)


def test_hash_collisions_do_not_change_matches(monkeypatch, search):
    monkeypatch.setattr(sequences, "SLOT_BITS", 1)
    assert search() == EXPECTED_MATCHES
