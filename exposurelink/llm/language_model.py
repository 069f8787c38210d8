"""Score documents by their likelihood under a subword unigram language model.

A text is a sequence of ASCII-lowercased words plus an end-of-sequence (EOS) token. Its probability is summed over all
segmentations into pieces of an existing SentencePiece vocabulary. Pieces never cross word boundaries, so the text
lattice factors into word lattices, and each distinct word's marginal is computed once. The vocabulary scores are the
prior weights; expectation maximisation (EM) fits them to the training corpus while keeping the pieces fixed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from exposurelink.llm.batches import (
    LOWER_CASED,
    TokenizedBatch,
    lengths_to_offsets,
    lookup_indices,
    split_batches,
    with_text_columns,
)
from exposurelink.llm.corpus import text_or_empty
from exposurelink.llm.lattice import Lattice, build_trie
from exposurelink.operators.joins import salted_join
from exposurelink.sources.workspace import materialize

# Additive smoothing constant for the word-level baseline.
SMOOTHING = 0.1

# Size limit for broadcasting the most frequent words. All other words are looked up with a join.
FREQUENT_WORDS_BYTES = 24 << 20

# Unigram log probabilities are never this low; lower scores indicate the merge ranks of a BPE vocabulary.
_LEAST_LOG_PROBABILITY = -100


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as bytes, with their probabilities. Includes all single bytes; a space marks a word start."""

    pieces: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece model. Scores that are ranks rather than log probabilities get Zipf weights."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        if scores.min() < _LEAST_LOG_PROBABILITY:
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        return cls.from_scores(
            dict(zip(map(model.id_to_piece, piece_ids), scores.tolist()))
        )

    @classmethod
    def from_scores(cls, scores: dict[str, float]) -> "Vocabulary":
        """Build a vocabulary from log weights. Missing single bytes get the minimum weight so any text is encodable."""
        weights = defaultdict(float)
        for piece, score in scores.items():
            weights[piece.replace("▁", " ").encode()] += math.exp(score)
        weights = (
            dict.fromkeys((bytes([code]) for code in range(256)), min(weights.values()))
            | weights
        )
        return cls(
            list(weights), np.array(list(weights.values())) / sum(weights.values())
        )

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Trie of the pieces, used to build lattices."""
        return build_trie(self.pieces)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: natural log probabilities of the pieces and EOS, plus training corpus statistics.

    ``words`` holds every training ``word`` with its ``count`` and ``log_marginal``. ``texts`` is the document
    count. ``tokens`` and ``distinct_tokens`` include EOS, which occurs once per document.
    """

    vocabulary: Vocabulary
    log_probabilities: np.ndarray
    log_end: float
    words: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per row.

        ``score`` comes from the lattice and ``base_score`` from smoothed word counts. Null or empty text is scored
        as EOS alone. Texts and words are not truncated, duplicate rows and null IDs are preserved, other columns
        are ignored, and empty input produces empty output.
        """
        partial_sums = _sum_frequent_words(
            documents.select("doc_id", "text"), self._frequent_words()
        ).drop("text")
        partial_sums = materialize(
            partial_sums.withColumn("row", F.monotonically_increasing_id())
        )
        rare = salted_join(
            partial_sums.select("row", F.explode("rare").alias("word")),
            self.words,
            "word",
            ["row"],
            "left",
        )
        unseen_word = F.when(F.col("count").isNull(), F.col("word"))
        rare = _with_marginals(
            rare, "spelled", unseen_word, self.vocabulary, self.log_probabilities
        )
        rare = rare.groupBy("row").agg(
            F.count("count").alias("rare_known"),
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias(
                "rare_log_counts"
            ),
            F.sum(F.coalesce("log_marginal", "spelled")).alias("rare_log_marginal"),
        )

        def combine_sums(name: str, eos_value: float) -> Column:
            return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) + eos_value

        log_total = math.log10(self.tokens + SMOOTHING * (self.distinct_tokens + 1))
        log_counts = combine_sums("log_counts", math.log10(self.texts + SMOOTHING))
        joined = partial_sums.drop("rare").join(rare, "row", "left")
        return joined.select(
            "doc_id",
            "n_tokens",
            combine_sums("known", int(self.texts > 0)).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (combine_sums("log_marginal", self.log_end) / math.log(10)).alias("score"),
        )

    def _frequent_words(self) -> pa.Table:
        """Collect the most frequent words that fit in ``FREQUENT_WORDS_BYTES``, using a power-of-two count cutoff."""
        bucket = F.floor(F.log2("count"))
        sizes = dict(
            self.words.groupBy(bucket).agg(F.sum(F.length("word") + 24)).collect()
        )
        top_buckets = [
            low
            for low in sizes
            if sum(sizes[high] for high in sizes if high >= low) <= FREQUENT_WORDS_BYTES
        ]
        return self.words.filter(bucket.isin(top_buckets)).toArrow()


def fit_language_model(
    documents: DataFrame, vocabulary: Vocabulary, rounds: int = 3
) -> LanguageModel:
    """Count the words in the documents and fit the piece weights with ``rounds`` EM iterations.

    With zero rounds or no words, the vocabulary's prior weights are kept. Rows are not deduplicated.
    """
    counts = _count_words(documents)
    n_docs = documents.count()
    n_distinct, n_words = counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    prior = vocabulary.probabilities * len(vocabulary.pieces)
    piece_counts = prior + vocabulary.probabilities * n_words
    for _ in range(rounds):
        piece_counts = prior + _compute_expected_counts(
            counts, vocabulary, np.log(piece_counts / (piece_counts.sum() + n_docs + 1))
        )
    total = piece_counts.sum() + n_docs + 1
    log_probabilities = np.log(piece_counts / total)
    word_stats = materialize(
        _with_marginals(
            counts, "log_marginal", F.col("word"), vocabulary, log_probabilities
        )
    )
    log_end = math.log((n_docs + 1) / total)
    return LanguageModel(
        vocabulary,
        log_probabilities,
        log_end,
        word_stats,
        n_docs,
        n_words + n_docs,
        n_distinct + (n_docs > 0),
    )


def _count_words(documents: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            distinct_words, word_ids = TokenizedBatch(
                batch["text"], LOWER_CASED
            ).vocabulary()
            yield pa.record_batch(
                {
                    "word": distinct_words.cast(pa.binary()),
                    "count": np.bincount(word_ids),
                }
            )

    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_per_batch, "word binary, count bigint"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def _compute_expected_counts(
    counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    trie = vocabulary.trie

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probabilities))
        for batch in split_batches(batches, "word"):
            piece_counts += Lattice(
                batch["word"], trie, log_probabilities
            ).expected_counts(batch["count"].to_numpy())
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    totals = (
        counts.mapInArrow(run_e_step, "piece bigint, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(),
        totals["sum(uses)"].to_numpy(),
        len(log_probabilities),
    )


def _with_marginals(
    rows: DataFrame,
    name: str,
    word: Column,
    vocabulary: Vocabulary,
    log_probabilities: np.ndarray,
) -> DataFrame:
    """Add column ``name`` with each word's log marginal probability, or 0 where the word is null."""
    trie = vocabulary.trie

    def compute_marginals(words: pa.Array) -> tuple[np.ndarray]:
        result = np.zeros(len(words))
        if words.null_count < len(words):
            result[np.asarray(words.is_valid())] = Lattice(
                words.drop_null(), trie, log_probabilities
            ).log_marginals()
        return (result,)

    return with_text_columns(rows, f"{name} double", compute_marginals, word)


def _sum_frequent_words(documents: DataFrame, frequent_words: pa.Table) -> DataFrame:
    """Add each document's partial sums over frequent words, and a ``rare`` array of the words left to score."""
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(
        (
            frequent_words["word"].cast(pa.large_binary()).combine_chunks(),
            np.append(np.log10(frequent_words["count"].to_numpy() + SMOOTHING), 0.0),
            np.append(frequent_words["log_marginal"].to_numpy(), 0.0),
        )
    )

    def compute_partial_sums(texts: pa.Array) -> tuple:
        lookup_words, log_counts, log_marginals = broadcast_lookup.value
        words = TokenizedBatch(texts, LOWER_CASED)
        distinct_words, word_ids = words.vocabulary()
        entries = lookup_indices(lookup_words, distinct_words)[word_ids]
        n_rare = words.total(entries < 0).astype(np.int64)
        rare = pa.ListArray.from_arrays(
            lengths_to_offsets(n_rare),
            distinct_words.take(word_ids[entries < 0]).cast(pa.binary()),
        )
        sums = words.total(log_counts[entries]), words.total(log_marginals[entries])
        return words.counts + 1, words.counts - n_rare, *sums, rare

    schema = "n_tokens bigint, known bigint, log_counts double, log_marginal double, rare array<binary>"
    return with_text_columns(documents, schema, compute_partial_sums)
