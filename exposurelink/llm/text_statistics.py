"""Language-agnostic text quality statistics, transformed to be approximately normally distributed."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exposurelink.llm.batches import (
    LOWER_CASED,
    TokenizedBatch,
    lengths_to_offsets,
    count_characters,
    is_run_start,
    with_text_columns,
)

# Character classes whose relative frequency is computed for each text.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "#*$%&|<>{}[]\\^~=+_",
    "stops": ".,;:",
    "exclamations": "!?",
    "line_ends": "\n",
}

STATISTICS = (
    "words",
    "word_length",
    *CHARACTER_CLASSES,
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
)

# Smooth the ratios with a pseudo-count of ordinary words so that very short texts do not become outliers.
_PRIOR_WORDS = 10
_PRIOR_WORD_LENGTH = 5


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add a ``statistics`` array column in ``STATISTICS`` order. Its values are finite for every text."""
    return with_text_columns(documents, "statistics array<double>", _compute_statistics)


def stack_features(columns: list[np.ndarray]) -> pa.Array:
    """Stack feature columns into one feature array per row."""
    matrix = np.column_stack(columns).astype(float)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.full(len(matrix), len(columns))), matrix.ravel()
    )


def _compute_statistics(texts: pa.Array) -> tuple[pa.Array]:
    words = TokenizedBatch(texts, LOWER_CASED)
    _, ids = words.vocabulary()
    smoothed_count = words.counts + _PRIOR_WORDS
    smoothed_length = words.total(words.lengths) + _PRIOR_WORDS * _PRIOR_WORD_LENGTH
    bigram_starts = words.window_starts(2)
    trigram_starts = words.window_starts(3)
    trigram_hashes = (
        (ids[trigram_starts] * 1_000_003 + ids[trigram_starts + 1]) * 1_000_003
        + ids[trigram_starts + 2]
    ) % 1_099_511_627_689
    word_counts = [
        words.total(words.lengths <= 3),
        np.bincount(
            words.owner[bigram_starts],
            ids[bigram_starts] == ids[bigram_starts + 1],
            len(texts),
        ),
        _count_duplicates(words.owner, ids, len(texts)),
        _count_duplicates(words.owner[trigram_starts], trigram_hashes, len(texts)),
    ]
    ratios = [
        count_characters(texts, chars) / (smoothed_length + smoothed_count)
        for chars in CHARACTER_CLASSES.values()
    ]
    ratios += [count / smoothed_count for count in word_counts]
    arcsine_ratios = [np.arcsin(np.sqrt(np.minimum(ratio, 1))) for ratio in ratios]
    return (
        stack_features(
            [
                np.log(smoothed_count),
                np.log(smoothed_length / smoothed_count),
                *arcsine_ratios,
            ]
        ),
    )


def _count_duplicates(
    text_indices: np.ndarray, values: np.ndarray, texts: int
) -> np.ndarray:
    """Count duplicate values per text, excluding first occurrences. Values must fit in 40 bits."""
    keys = np.sort(text_indices << 40 | values)
    return np.bincount(keys[~is_run_start(keys)] >> 40, minlength=texts)
