"""Classify headlines using a manually maintained list of weighted phrases."""

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from exposurelink.functions.binding import literal_map
from exposurelink.functions.news import asset_if_relevant
from exposurelink.functions.text import tokenize_headline, match_longest_phrases
from exposurelink.operators.joins import salted_join
from exposurelink.operators.rows import with_column_computed_once
from exposurelink.operators.sequences import find_sequences
from exposurelink.vocabulary import NO_ASSET

# Rule lists up to this size are inlined in the query plan, so scoring needs no shuffle.
MAX_INLINE_RULES = 2000

_HITS = "array<struct<phrase string, asset string, weight int>>"


class PhraseScorer:
    """Classifier that marks a headline as relevant if it contains a listed phrase as whole tokens.

    The predicted asset has the highest total weight over its distinct matching phrases. ``rules`` is the
    normalized, deduplicated list: one row per token sequence and asset, keeping the highest weight.
    """

    def __init__(self, phrases: DataFrame):
        self.rules = (
            phrases.groupBy(
                F.array_join(tokenize_headline("phrase"), " ").alias("phrase"), "asset"
            )
            .agg(F.max("weight").alias("weight"))
            .filter(F.col("phrase") != "")
        )
        collected_rules = self.rules.take(MAX_INLINE_RULES + 1)
        self._inline_hits = (
            _inline_hits(collected_rules)
            if len(collected_rules) <= MAX_INLINE_RULES
            else None
        )

    @property
    def is_inline(self) -> bool:
        """Whether scoring is a row-level expression, which a streaming query can apply before stateful operators."""
        return self._inline_hits is not None

    def __call__(self, news: DataFrame) -> DataFrame:
        """Add ``is_relevant`` and ``exposure_asset`` to rows with a ``headline``."""
        hits = F.col("hits")
        is_relevant = F.when(
            F.col("headline").isNotNull(), (F.size(hits) > 0).cast("int")
        )
        top_asset = F.coalesce(
            F.array_min(_score_assets(hits))["asset"], F.lit(NO_ASSET)
        )
        asset = F.when(F.size(hits) == 1, hits[0]["asset"]).otherwise(top_asset)
        scored = self.with_hits(news).withColumn("is_relevant", is_relevant)
        return with_column_computed_once(
            scored, "exposure_asset", asset_if_relevant(F.col("is_relevant"), asset)
        ).drop("hits")

    def with_hits(self, news: DataFrame) -> DataFrame:
        """Add ``hits``: the distinct rules that match the row's ``headline``."""
        no_hits = F.array().cast(_HITS)
        if self.is_inline:
            return with_column_computed_once(
                news, "hits", F.coalesce(self._inline_hits, no_hits)
            )
        texts = with_column_computed_once(
            news.select("headline").distinct(), "tokens", tokenize_headline("headline")
        )
        hits = (
            find_sequences(texts, "headline", self.rules, "phrase")
            .groupBy("headline")
            .agg(F.collect_list(F.struct("phrase", "asset", "weight")).alias("hits"))
        )
        joined = salted_join(news, hits, "headline", news.columns, "left")
        return joined.select(*news.columns, F.coalesce("hits", no_hits).alias("hits"))


def find_asset_mentions(headlines: DataFrame, scorer: PhraseScorer) -> DataFrame:
    """Return each asset a headline mentions, with its phrases, score and rank within the headline."""
    hits = scorer.with_hits(headlines.select("headline_id", "headline"))
    hits = hits.filter(F.size("hits") > 0).select("headline_id", "hits").distinct()
    ranked_assets = F.sort_array(F.array_distinct(_score_assets(F.col("hits"))))
    asset_hits = F.filter("hits", lambda hit: hit["asset"] == F.col("mention.asset"))
    return hits.select(
        "*", F.posexplode(ranked_assets).alias("place", "mention")
    ).select(
        "headline_id",
        "mention.asset",
        F.sort_array(asset_hits["phrase"]).alias("phrases"),
        (-F.col("mention.negated_score")).alias("score"),
        (F.col("place") + 1).alias("rank"),
    )


def _inline_hits(rules: list[Row]) -> Column:
    """Build an expression for the matching rules. A phrase match also includes the rules for its token prefixes."""
    by_phrase = defaultdict(list)
    for rule in rules:
        by_phrase[rule.phrase].append(rule.asDict())
    prefix_rules = {
        phrase: [
            rule
            for prefix in accumulate(phrase.split(" "), "{} {}".format)
            for rule in by_phrase.get(prefix, [])
        ]
        for phrase in by_phrase
    }
    lookup = literal_map(prefix_rules, _HITS)
    return F.array_distinct(
        F.flatten(
            F.transform(
                match_longest_phrases("headline", prefix_rules),
                lambda phrase: lookup[phrase],
            )
        )
    )


def _score_assets(hits: Column) -> Column:
    """Return ``(negated_score, asset)`` for each hit on an asset, so the highest score sorts first."""

    def score_hit(hit: Column) -> Column:
        asset_hits = F.filter(hits, lambda other: other["asset"] == hit["asset"])
        negated_score = F.aggregate(
            asset_hits, F.lit(0).cast("bigint"), lambda acc, rule: acc - rule["weight"]
        )
        return F.struct(
            negated_score.alias("negated_score"), hit["asset"].alias("asset")
        )

    return F.transform(F.filter(hits, lambda hit: hit["asset"] != NO_ASSET), score_hit)
