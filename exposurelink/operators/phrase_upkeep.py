"""Reports for maintaining the phrase list: hit counts for existing phrases and suggestions for new ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.binding import bind_once
from exposurelink.functions.measures import safe_divide
from exposurelink.functions.text import tokenize_headline
from exposurelink.operators.joins import salted_join
from exposurelink.operators.phrases import PhraseScorer
from exposurelink.operators.rows import repartition_for_parallelism, top_k_per_group
from exposurelink.sources.workspace import materialize
from exposurelink.vocabulary import ASSET_CLASSES, ASSETS, NOT_APPLICABLE

# Minimum precision of a suggested phrase on the labelled texts that contain it. Allows for label noise.
MIN_SUGGESTED_PRECISION = 0.85


def build_hit_report(headlines: DataFrame, scorer: PhraseScorer) -> DataFrame:
    """Count the headlines each rule matches: in total, as the only matching phrase, and by relevance label."""
    hits = scorer.with_hits(headlines.select("headline_id", "headline", "relevant"))
    counts = {
        "hit_count": F.count("*"),
        "sole_hit_count": F.count_if("is_sole"),
        "relevant_count": F.count_if(F.col("relevant") == 1),
        "irrelevant_count": F.count_if(F.col("relevant") == 0),
    }
    rule_stats = (
        hits.filter(F.size("hits") > 0)
        .select("headline_id", "relevant", "hits")
        .distinct()
        .withColumn("is_sole", F.size(F.array_distinct("hits.phrase")) == 1)
        .select("relevant", "is_sole", F.inline("hits"))
        .groupBy("phrase", "asset")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return scorer.rules.join(rule_stats, ["phrase", "asset"], "left").fillna(
        0, list(counts)
    )


def suggest_phrases(
    headlines: DataFrame, scorer: PhraseScorer, count: int = 10, max_words: int = 4
) -> DataFrame:
    """Return the top ``count`` high-precision n-grams per asset, ranked by how many misclassified texts they cover.

    Labelled texts are deduplicated so that frequently repeated stories do not inflate the counts. An n-gram has
    up to ``max_words`` words, like a listed phrase. Its ``new_count`` is the number of misclassified texts it covers
    that no higher-ranked n-gram does; n-grams that add no coverage are dropped. Ties are broken in favour of the
    longer n-gram, so whole phrases are suggested rather than fragments.
    """
    has_asset_label = (F.col("relevant") == 1) & F.col("asset_label").isin(
        *ASSET_CLASSES
    )
    label = F.when(has_asset_label, F.col("asset_label")).when(
        F.col("relevant") == 0, NOT_APPLICABLE
    )
    texts = headlines.select("headline", label.alias("label")).dropna().distinct()
    scored = materialize(
        scorer(repartition_for_parallelism(texts, "headline", "label")).withColumn(
            "text", F.monotonically_increasing_id()
        )
    )
    ngrams = scored.select(
        "text",
        "label",
        (F.col("exposure_asset") != F.col("label")).alias("is_missed"),
        F.explode(
            bind_once(
                tokenize_headline("headline"),
                lambda tokens: _word_ngrams(tokens, max_words),
            )
        ).alias("phrase"),
    )

    def count_for_asset(asset: str) -> Column:
        matches_asset = F.col("label") == asset
        missed_count = F.count_if(matches_asset & F.col("is_missed")).alias(
            "missed_count"
        )
        return F.struct(
            F.count_if(matches_asset).alias("text_count"),
            missed_count,
            F.lit(asset).alias("asset"),
        )

    candidates = (
        ngrams.groupBy("phrase")
        .agg(
            F.count("*").alias("texts"),
            F.greatest(*map(count_for_asset, ASSETS)).alias("best"),
        )
        .select(
            "phrase",
            "best.*",
            safe_divide(F.col("best.text_count"), F.col("texts")).alias("precision"),
        )
        .filter(
            (F.col("precision") >= MIN_SUGGESTED_PRECISION)
            & (F.col("missed_count") > 0)
        )
        .join(scorer.rules, ["phrase", "asset"], "left_anti")
    )
    misclassified = ngrams.filter(F.col("is_missed") & F.col("label").isin(*ASSETS))
    matches = salted_join(misclassified, candidates, "phrase", ["text"]).filter(
        F.col("label") == F.col("asset")
    )
    sort_key = F.struct(-F.col("missed_count"), -F.length("phrase"), "phrase")
    suggestions = (
        matches.groupBy("text")
        .agg(F.min_by(F.struct(*candidates.columns), sort_key).alias("first"))
        .groupBy("first")
        .agg(F.count("*").alias("new_count"))
    )
    ranked = top_k_per_group(
        suggestions.select("first.*", "new_count"), ["asset"], [sort_key], count
    )
    return ranked.select(
        "asset",
        "rank",
        "phrase",
        "missed_count",
        "new_count",
        "text_count",
        "precision",
    )


def _word_ngrams(tokens: Column, max_words: int) -> Column:
    """Return the distinct n-grams of up to ``max_words`` tokens."""

    def build_ngrams(length: int) -> Column:
        return F.transform(
            tokens,
            lambda _, index: F.array_join(F.slice(tokens, index + 1, length), " "),
        )

    return F.array_distinct(F.concat(*map(build_ngrams, range(1, max_words + 1))))
