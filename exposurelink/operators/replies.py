"""Validate hosted model replies against their response schemas and query the reply log."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposurelink.functions.measures import percentage
from exposurelink.functions.news import asset_if_relevant
from exposurelink.functions.replies import (
    parse_json_enum,
    parse_json_object,
    string_field_flags,
)
from exposurelink.operators.joins import salted_join
from exposurelink.operators.news import distinct_texts
from exposurelink.operators.rows import latest, with_column_computed_once
from exposurelink.vocabulary import (
    ASSET_CLASSES,
    LARGE_MODEL,
    NO_MATCHING,
    NOT_APPLICABLE,
    RELEVANCE_CLASSES,
    SMALL_MODEL,
)

OK = "ok"

# Ordering columns used to select the latest attempt; reply_id breaks ties.
ATTEMPT_ORDER = ("replied_at", "reply_id")

MATCH_FIELDS = ("best_match", "score", "justification")


def validate_relevance(replies: DataFrame) -> DataFrame:
    """Validate ``relevance_pred_raw``, adding ``relevance_verdict`` and ``is_relevant`` (null if invalid)."""
    raw = F.col("relevance_pred_raw")
    verdict, value = _validate_enum_field(raw, "relevant", RELEVANCE_CLASSES)
    return (
        with_column_computed_once(
            replies, "_reply", parse_json_enum(raw, "relevant", RELEVANCE_CLASSES)
        )
        .withColumns(
            {"relevance_verdict": verdict, "is_relevant": value.try_cast("int")}
        )
        .drop("_reply")
    )


def validate_asset(replies: DataFrame) -> DataFrame:
    """Validate ``asset_pred_raw`` for relevant rows, adding ``asset_verdict`` and ``exposure_asset``.

    Also adds ``parse_ok``, which is true when the relevance and asset replies form a complete classification.
    """
    raw = F.col("asset_pred_raw")
    is_relevant = F.col("is_relevant")
    verdict, value = _validate_enum_field(raw, "exposure_asset", ASSET_CLASSES)
    return (
        with_column_computed_once(
            replies,
            "_reply",
            F.when(
                is_relevant == 1, parse_json_enum(raw, "exposure_asset", ASSET_CLASSES)
            ),
        )
        .withColumn(
            "asset_verdict", F.when(is_relevant == 1, verdict).otherwise("not_asked")
        )
        .withColumn("exposure_asset", asset_if_relevant(is_relevant, value))
        .withColumn(
            "parse_ok", is_relevant.isNotNull() & F.col("exposure_asset").isNotNull()
        )
        .drop("_reply")
    )


def validate_classifier_replies(replies: DataFrame) -> DataFrame:
    """Validate the relevance and asset replies of each attempt."""
    return validate_asset(validate_relevance(replies))


def quarantine_reason() -> Column:
    """Why a checked attempt is unusable, such as 'asset: bad_value'; null if it is sound."""
    return (
        F.when(F.col("headline").isNull(), "headline: missing")
        .when(
            F.col("is_relevant").isNull(),
            F.concat(F.lit("relevance: "), "relevance_verdict"),
        )
        .when(
            F.col("exposure_asset").isNull(),
            F.concat(F.lit("asset: "), "asset_verdict"),
        )
    )


def check_match_replies(replies: DataFrame) -> DataFrame:
    """Validate each adjudicator ``reply`` against its ``candidates``, adding ``verdict`` and, if valid, its fields."""
    raw = F.col("reply")
    reply = F.col("_reply")
    is_quoted = F.col("_is_quoted")
    match, score, justification = (reply[field] for field in MATCH_FIELDS)
    is_integer = ~is_quoted["score"] & score.rlike(r"\A-?[0-9]+\z")
    is_allowed_match = (match == NO_MATCHING) | F.array_contains("candidates", match)
    verdict = (
        F.when(raw.isNull(), "no_reply")
        .when(reply.isNull(), "malformed")
        .when(match.isNull() | score.isNull() | justification.isNull(), "missing_field")
        .when(
            _is_not_true(
                is_quoted["best_match"] & is_quoted["justification"] & is_integer
            ),
            "wrong_type",
        )
        .when(_is_not_true(score.try_cast("int").between(1, 5)), "out_of_range")
        .when(_is_not_true(is_allowed_match), "not_a_candidate")
        .otherwise(OK)
    )
    parsed = with_column_computed_once(
        replies, "_reply", parse_json_object(raw, MATCH_FIELDS)
    )
    parsed = with_column_computed_once(
        parsed,
        "_is_quoted",
        F.when(reply.isNotNull(), string_field_flags(raw, MATCH_FIELDS)),
    )
    decoded_fields = dict(
        zip(MATCH_FIELDS, (match, score.try_cast("int"), justification))
    )
    return (
        parsed.withColumn("verdict", verdict)
        .withColumns(
            {
                name: F.when(F.col("verdict") == OK, value)
                for name, value in decoded_fields.items()
            }
        )
        .drop("_reply", "_is_quoted")
    )


def get_latest_attempts(replies: DataFrame, endpoint: str = SMALL_MODEL) -> DataFrame:
    """Return the endpoint's latest attempt for each text, valid or not, with its validation verdicts."""
    return validate_classifier_replies(
        latest(_filter_by_endpoint(replies, endpoint), ["headline"], ATTEMPT_ORDER)
    )


@dataclass(frozen=True)
class LookupClassifier:
    """Classify headlines by joining them to ``answers``, a lookup table with one row per text.

    Unmatched headlines get a null ``is_relevant``. ``sample_from`` is passed to ``salted_join``, and ``extra``
    lists additional columns of ``answers`` to include in the output.
    """

    answers: DataFrame
    sample_from: DataFrame | None = None
    extra: tuple[str, ...] = ()

    def __call__(self, news: DataFrame) -> DataFrame:
        """Add ``is_relevant`` and ``exposure_asset``, salting the join to handle skew from repeated texts."""
        joined = salted_join(
            news, self._classes(), "headline", news.columns, "left", self.sample_from
        )
        return self._completed(joined, news)

    def for_texts(self, texts: DataFrame) -> DataFrame:
        """Classify deduplicated texts with a plain join, since unique keys need no salting."""
        return self._completed(texts.join(self._classes(), "headline", "left"), texts)

    def _classes(self) -> DataFrame:
        return self.answers.select(
            "headline", "is_relevant", "exposure_asset", *self.extra
        )

    def _completed(self, joined: DataFrame, news: DataFrame) -> DataFrame:
        asset = asset_if_relevant(F.col("is_relevant"), F.col("exposure_asset"))
        return joined.select(
            *news.columns, *self.extra, "is_relevant", asset.alias("exposure_asset")
        )


def get_rescore_backlog(
    headlines: DataFrame, replies: DataFrame, endpoint: str = SMALL_MODEL
) -> DataFrame:
    """Return texts whose latest attempt is missing or invalid, with the reason and when they were first received."""
    texts = distinct_texts(
        headlines.filter(F.col("headline").isNotNull()),
        F.min("received_at").alias("waiting_since"),
    )
    attempts = _filter_by_endpoint(replies, endpoint).distinct()
    attempts = latest(
        attempts, ["headline"], ATTEMPT_ORDER, F.count("*").alias("attempt_count")
    )
    reason = (
        F.when(F.col("reply_id").isNull(), "never_scored")
        .when(F.col("error_text").isNotNull(), "call_failed")
        .when(F.col("is_relevant").isNull(), "bad_relevance")
        .otherwise("bad_asset")
    )
    return (
        texts.join(validate_classifier_replies(attempts), "headline", "left")
        .filter(_is_not_true(F.col("parse_ok")))
        .select(
            "headline",
            reason.alias("reason"),
            "attempt_count",
            "headline_count",
            "waiting_since",
        )
        .fillna(0, ["attempt_count"])
    )


def find_disagreements(replies: DataFrame) -> DataFrame:
    """Return texts with conflicting valid outcomes from the same endpoint, with the majority and latest outcome."""
    outcomes = sorted((*ASSET_CLASSES, NOT_APPLICABLE))
    counts = F.col("counts")
    outcome_counts = (
        _get_valid_outcomes(replies)
        .distinct()
        .groupBy("endpoint", "headline")
        .agg(
            F.count("*").alias("attempt_count"),
            F.array(
                *(F.count_if(F.col("outcome") == outcome) for outcome in outcomes)
            ).alias("counts"),
            F.max_by("outcome", F.struct(*ATTEMPT_ORDER)).alias("latest_outcome"),
        )
    )
    majority_count = F.array_max(counts)
    return outcome_counts.filter(majority_count < F.col("attempt_count")).select(
        "endpoint",
        "headline",
        "attempt_count",
        F.size(F.array_remove(counts, 0)).alias("outcome_count"),
        F.element_at(
            F.lit(outcomes), F.array_position(counts, majority_count).cast("int")
        ).alias("majority_outcome"),
        majority_count.alias("majority_count"),
        "latest_outcome",
    )


def agreement(
    replies: DataFrame,
    small_endpoint: str = SMALL_MODEL,
    large_endpoint: str = LARGE_MODEL,
) -> DataFrame:
    """Cross-tabulate the latest valid outcomes of two endpoints over the texts that both classified."""

    def latest_outcome(endpoint: str) -> Column:
        return F.max_by(
            "outcome", F.when(F.col("endpoint") == endpoint, F.struct(*ATTEMPT_ORDER))
        )

    text_count = F.col("text_count")
    return (
        _get_valid_outcomes(
            replies.filter(F.col("endpoint").isin(small_endpoint, large_endpoint))
        )
        .groupBy("headline")
        .agg(
            latest_outcome(small_endpoint).alias("small_outcome"),
            latest_outcome(large_endpoint).alias("large_outcome"),
        )
        .dropna()
        .groupBy("small_outcome", "large_outcome")
        .agg(F.count("*").alias("text_count"))
        .withColumn(
            "percentage",
            percentage(text_count, F.sum(text_count).over(Window.partitionBy())),
        )
    )


def _filter_by_endpoint(replies: DataFrame, endpoint: str) -> DataFrame:
    return replies.filter(
        (F.col("endpoint") == endpoint) & F.col("headline").isNotNull()
    ).drop("endpoint")


def _get_valid_outcomes(replies: DataFrame) -> DataFrame:
    """Return one ``outcome`` per valid attempt: an asset class, or 'N/A' if the headline is not relevant."""
    validated = validate_classifier_replies(
        replies.filter(F.col("headline").isNotNull())
    )
    outcome = F.col("exposure_asset").alias("outcome")
    return validated.filter("parse_ok").select(
        "endpoint", "headline", *ATTEMPT_ORDER, outcome
    )


def _validate_enum_field(
    raw: Column, field: str, allowed_values: Sequence[str]
) -> tuple[Column, Column]:
    """Check a field of the parsed ``_reply`` against ``allowed_values``; return the verdict and the value if valid."""
    reply = F.col("_reply")
    is_allowed = reply[field].isin(*allowed_values)
    verdict = (
        F.when(raw.isNull(), "no_reply")
        .when(reply.isNull(), "malformed")
        .when(reply[field].isNull(), "missing_field")
        .when(is_allowed, OK)
        .otherwise("bad_value")
    )
    return verdict, F.when(is_allowed, reply[field])


def _is_not_true(condition: Column) -> Column:
    """Return true when the condition is false or null, like SQL's ``IS NOT TRUE``."""
    return ~F.coalesce(condition, F.lit(False))
