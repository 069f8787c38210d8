"""Rule-based quality filtering in pure Spark SQL, with cutoffs certified to bound the false rejection rate.

The rules tighten together over a fixed sequence of strictness levels, chosen independently of the labelled data.
For each stratum and level, an exact binomial test on the labelled documents checks that the false rejection rate
is within the limit (Angelopoulos et al., "Learn then Test", 2021). A stratum's levels are nested, which allows
fixed-sequence testing; a Bonferroni correction controls the error probability across strata.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposurelink.functions.binding import bind_once
from exposurelink.llm.binomial import binomial_cdf
from exposurelink.llm.corpus import text_or_empty
from exposurelink.operators.joins import fits_broadcast
from exposurelink.sources.workspace import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# Level 0 disables the rules, level 1 uses the lenient cutoffs, and this maximum level uses the strict ones.
LEVELS = 16

_SALT_BUCKETS = 64


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects documents whose SQL ``measure`` is past the cutoff, in the direction of ``lenient``."""

    name: str
    measure: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for a level, or null for level 0."""
        return F.when(level > 0, self.lenient + (level - 1) * self._step)

    def first_rejecting_level(self) -> Column:
        """Return the lowest level that rejects the document, or null if it has no words."""
        steps = F.when(
            F.col("n_words") > 0, (F.expr(self.measure) - self.lenient) / self._step
        )
        return F.when(steps < 0, 1).otherwise(F.floor(steps) + 2)

    @property
    def _step(self) -> float:
        return (self.strict - self.lenient) / (LEVELS - 1)


RULES = (
    QualityRule("symbols_per_word", "n_symbols / n_words", 1.0, 0.1),
    QualityRule("capitals", "n_capitals / word_chars", 0.9, 0.3),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.9, 0.3),
    QualityRule("long_words", "word_chars / n_words", 25.0, 10.0),
    QualityRule("short_words", "word_chars / n_words", 1.5, 3.0),
)


@dataclass(frozen=True)
class RiskConfig:
    """Bounds the false rejection rate of every stratum at ``limit``, with confidence ``1 - error``.

    Strata with fewer than ``min_good`` documents labelled good are pooled and certified as a single stratum.
    """

    limit: float = 0.05
    error: float = 0.05
    min_good: int = 300


def compute_text_metrics(documents: DataFrame, stratum: str) -> DataFrame:
    """Return ``doc_id``, ``stratum``, the metrics used by the rules, and ``base_failed`` for each row.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by a 5-gram that repeats within the text. The base
    check fails texts with fewer than 10 words (including null and empty texts) or more than 20% repeated words.
    Long texts are not truncated, rows are not deduplicated, and other columns are ignored.
    """
    text = text_or_empty()
    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(r"\S+"), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )

    def build_metrics_struct(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        metric_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(expr.cast("bigint").alias(name) for name, expr in metric_exprs.items())
        )

    metrics_df = documents.select(
        "doc_id",
        F.col(stratum).cast("string").alias("stratum"),
        F.inline(F.transform(F.array(tokenized), build_metrics_struct)),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def certify_levels(
    metrics_df: DataFrame,
    holdout: DataFrame,
    risk: RiskConfig = RiskConfig(),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return each stratum's selected ``level``, ``cutoffs`` and test statistics. The pooled stratum's key is null.

    ``holdout`` has one ``label`` per ``doc_id`` (1 for good). Only documents that pass the base check are used.
    Selects the certified level with the fewest misclassifications, breaking ties by distance to the middle level.
    Falls back to level 0 if there are too few labels to certify any level. Null strata are pooled.
    """
    eligible_df = metrics_df.filter(~F.col("base_failed")).select(
        "doc_id", "stratum", _min_rejecting_level(rules).alias("from")
    )
    counts = (
        eligible_df.join(holdout, "doc_id").groupBy("stratum", "from", "label").count()
    )
    is_good = F.col("label") == 1
    is_rejected = F.col("from") <= F.col("level")

    def count_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    has_enough_labels = (
        count_if(is_good).over(Window.partitionBy("stratum")) >= risk.min_good
    )
    level_stats = materialize(
        counts.withColumn("stratum", F.when(has_enough_labels, F.col("stratum")))
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
        .groupBy("stratum", "level")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & ~is_rejected).alias("bad_kept"),
        )
    )
    n_strata = level_stats.filter(F.col("level") == 0).count()
    level_stats = level_stats.withColumn(
        "p_value", binomial_cdf(F.col("good_rejected"), F.col("n_good"), risk.limit)
    )
    certified_levels = level_stats.filter(
        (F.col("level") == 0) | (F.col("p_value") * n_strata <= risk.error)
    )
    sort_key = F.struct(
        F.col("good_rejected") + F.col("bad_kept"),
        F.abs(F.col("level") - LEVELS // 2),
        "level",
    )
    best_levels = (
        certified_levels.groupBy("stratum")
        .agg(F.min_by(F.struct("*"), sort_key).alias("best"))
        .select("best.*")
    )
    return best_levels.withColumn(
        "cutoffs",
        F.struct(*(rule.cutoff(F.col("level")).alias(rule.name) for rule in rules)),
    )


def apply_levels(
    metrics_df: DataFrame, levels: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the stratum's ``level`` and a ``kept`` flag for documents that pass both the base check and that level.

    A stratum missing from ``levels`` falls back to the pooled level, or to level 0 if there is none.
    """
    levels = materialize(levels.select("stratum", "level"))
    pooled_level = levels.filter(F.col("stratum").isNull()).agg(F.max("level")).scalar()
    if fits_broadcast(levels):
        joined_df = metrics_df.join(F.broadcast(levels), "stratum", "left")
    else:
        salted_levels = levels.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
        )
        joined_df = metrics_df.withColumn(
            "salt", F.pmod(F.hash("doc_id"), _SALT_BUCKETS)
        ).join(salted_levels, ["stratum", "salt"], "left")
    with_level_df = joined_df.select(
        *metrics_df.columns, F.coalesce("level", pooled_level, F.lit(0)).alias("level")
    )
    return with_level_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("level") < _min_rejecting_level(rules))
    )


def _min_rejecting_level(rules: Sequence[QualityRule]) -> Column:
    return F.least(F.lit(LEVELS + 1), *(rule.first_rejecting_level() for rule in rules))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. A hash check rules out most texts; the rest sort and compare their n-grams."""
    ngram_count = F.size(words) - (WINDOW_WORDS - 1)

    def map_ngrams(func) -> Column:
        starts = F.sequence(F.lit(0), ngram_count - 1)
        return F.transform(
            starts,
            lambda start: func(
                start, [words[start + offset] for offset in range(WINDOW_WORDS)]
            ),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(ngrams, i - 1)["text"], F.get(ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    hashes = map_ngrams(lambda _, ngram: F.xxhash64(*ngram))
    ngrams = map_ngrams(
        lambda start, ngram: F.struct(
            F.concat_ws(" ", *ngram).alias("text"), start.alias("start")
        )
    )
    return F.when(
        (ngram_count < 2) | (F.size(F.array_distinct(hashes)) == ngram_count), 0
    ).otherwise(
        bind_once(
            bind_once(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
    )
