"""Entity resolution: select the candidate, if any, that refers to the same entity as the requested name."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelink.functions.binding import bind_once
from exposurelink.functions.measures import sum_money, safe_divide
from exposurelink.functions.names import MATCH_REASONS, match_score, tokenize_name
from exposurelink.operators.joins import salted_join
from exposurelink.operators.name_search import NameSearch
from exposurelink.operators.replies import (
    ATTEMPT_ORDER,
    MATCH_FIELDS,
    OK,
    check_match_replies,
)
from exposurelink.operators.rows import latest, with_column_computed_once
from exposurelink.vocabulary import (
    AMBIGUOUS,
    ERROR,
    ERROR_PREFIX,
    MATCHED,
    NO_CANDIDATES,
    NO_CANDIDATES_REASON,
    NO_MATCHING,
)

# Takes a DataFrame with ``master_entity``, ``candidates``, ``candidate_ids`` and ``error_text`` (null unless
# the search failed). Adds the ``RESOLUTION_FIELDS`` columns and preserves every row.
Adjudicator = Callable[[DataFrame], DataFrame]

RESOLUTION_FIELDS = ("status", "best_match", "company_id", "score", "justification")


def by_rules(requests: DataFrame) -> DataFrame:
    """Select the candidate with the highest ``match_score``, breaking ties by candidate order."""
    return _score_by_rules(requests).drop("_scores")


def adjudicate_by_rules_unless_tied(requests: DataFrame) -> DataFrame:
    """Adjudicate like ``by_rules``, but mark tied matches as ambiguous and set their ``company_id`` to null."""
    top_score_count = F.size(F.filter("_scores", lambda score: score == F.col("score")))
    is_tied = (F.col("status") == MATCHED) & (top_score_count > 1)
    status = F.when(is_tied, AMBIGUOUS).otherwise(F.col("status"))
    tie_overrides = {
        "status": status,
        "company_id": F.when(~is_tied, F.col("company_id")),
    }
    return _score_by_rules(requests).withColumns(tie_overrides).drop("_scores")


def _score_by_rules(requests: DataFrame) -> DataFrame:
    def score_candidates(request_tokens: Column) -> Column:
        def score_candidate(name: Column) -> Column:
            return bind_once(
                tokenize_name(name),
                lambda tokens: match_score(
                    F.col("master_entity"), request_tokens, name, tokens
                ),
            )

        return F.transform("candidates", score_candidate)

    scored = with_column_computed_once(
        requests, "_scores", bind_once(tokenize_name("master_entity"), score_candidates)
    )
    best_score = F.array_max("_scores")
    position = F.when(best_score > 1, F.array_position("_scores", best_score))
    reason = F.element_at(
        F.lit([MATCH_REASONS[score] for score in sorted(MATCH_REASONS)]), best_score
    )
    return _apply_decision(
        scored, _build_decision(position, best_score, reason), scored.columns
    )


def adjudicate_by_replies(requests: DataFrame) -> DataFrame:
    """Adjudicate using the model's ``reply``. Replies that fail ``check_match_replies`` resolve to an error."""
    match = F.col("best_match")
    position = F.when(match != NO_MATCHING, F.array_position("candidates", match))
    decision = F.when(
        F.col("verdict") == OK,
        _build_decision(position, F.col("score"), F.col("justification")),
    )
    return _apply_decision(
        check_match_replies(requests),
        decision.otherwise(_build_error_outcome("verdict")),
        requests.columns,
    )


def adjudicate_by_probabilities(requests: DataFrame) -> DataFrame:
    """Adjudicate using a matcher's per-candidate ``probabilities``.

    The top candidate matches if its probability is at least 0.5. That scores 2, plus 1 per additional 0.125, up to 5.
    """
    max_probability = F.array_max("probabilities")
    position = F.when(
        max_probability >= 0.5, F.array_position("probabilities", max_probability)
    )
    score = F.least(
        F.greatest(F.floor(max_probability * 8) - 2, F.lit(1)), F.lit(5)
    ).cast("int")
    reason = F.format_string(
        "The learned matcher gives the likeliest candidate %.0f%%",
        max_probability * 100,
    )
    return _apply_decision(
        requests, _build_decision(position, score, reason), requests.columns
    )


def get_logged_attempts(
    requests: DataFrame, replies: DataFrame, *columns: str
) -> DataFrame:
    """Return every logged candidate list, with the extra log ``columns``, as adjudicator input."""
    attempts = replies.select(
        "reply_id", "request_id", "candidates", *columns
    ).distinct()
    names = requests.select("request_id", "master_entity").distinct()
    joined = salted_join(
        attempts, names, "request_id", ["reply_id"], sample_from=replies
    )
    return _parse_logged_candidates(joined).withColumn(
        "error_text", F.lit(None).cast("string")
    )


def compare_rules_to_model(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute agreement per rule score with the hosted model's valid replies for the same candidates."""
    attempts = get_logged_attempts(
        requests, replies.filter(F.col("error_text").isNull()), "reply"
    )
    model_decisions = adjudicate_by_replies(attempts).filter(
        F.col("status").isin(MATCHED, NO_MATCHING)
    )
    model_match = F.col("model_match")
    agrees = model_match == F.col("best_match")
    return (
        by_rules(
            model_decisions.select(
                *attempts.columns, F.col("best_match").alias("model_match")
            )
        )
        .groupBy(F.col("score").alias("rule_score"))
        .agg(
            F.count("*").alias("attempt_count"),
            F.count_if(agrees).alias("agreed_count"),
            F.count_if(~agrees & (model_match != NO_MATCHING)).alias(
                "other_match_count"
            ),
            F.count_if(~agrees & (model_match == NO_MATCHING)).alias("no_match_count"),
        )
        .withColumn(
            "agreement", safe_divide(F.col("agreed_count"), F.col("attempt_count"))
        )
    )


def final_attempts(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Join each request to its latest logged attempt, valid or not, as input for ``adjudicate_by_replies``."""
    names = requests.select("request_id", "master_entity").distinct()
    return _parse_logged_candidates(
        names.join(latest(replies, ["request_id"], ATTEMPT_ORDER), "request_id")
    )


def nested(resolutions: DataFrame) -> DataFrame:
    """Convert resolutions to the storage schema, nesting the decision in a ``resolution_result`` struct."""
    result = F.struct(*MATCH_FIELDS).alias("resolution_result")
    return resolutions.select(
        "request_id",
        "master_entity",
        "candidates",
        "candidate_ids",
        "status",
        "company_id",
        result,
    )


def aggregate_exposure_by_company(book: DataFrame, search: NameSearch) -> DataFrame:
    """Aggregate positions by LEI and the company their ``reported_name`` resolves to (null if unmatched)."""
    spellings = book.groupBy("lei", F.col("reported_name").alias("master_entity")).agg(
        F.count("*").alias("positions"), sum_money("exposure_value").alias("value")
    )
    company_name = F.when(F.col("status") == MATCHED, F.col("best_match")).alias(
        "company_name"
    )
    return (
        by_rules(search.with_candidates(spellings))
        .groupBy("lei", "company_id", company_name)
        .agg(
            F.count("master_entity").alias("spelling_count"),
            F.sum("positions").alias("position_count"),
            sum_money("value").alias("total_exposure"),
        )
    )


def _parse_logged_candidates(attempts: DataFrame) -> DataFrame:
    """Default null ``candidates`` to an empty array and add null ``candidate_ids``, since the log stores only names."""
    null_ids = F.lit(None).cast("array<bigint>")
    return attempts.withColumns(
        {"candidates": F.coalesce("candidates", F.array()), "candidate_ids": null_ids}
    )


def _apply_decision(
    df: DataFrame, decision: Column, passthrough_columns: list[str]
) -> DataFrame:
    """Apply ``decision`` to rows with candidates. Errors take precedence, so they are never reported as non-matches."""
    resolution = (
        F.when(F.col("error_text").isNotNull(), _build_error_outcome("error_text"))
        .when(
            F.size("candidates") == 0,
            _outcome(NO_CANDIDATES, NO_CANDIDATES, None, 0, NO_CANDIDATES_REASON),
        )
        .otherwise(decision)
    )
    return df.select(*passthrough_columns, F.inline(F.array(resolution)))


def _build_decision(position: Column, score: Column, justification: Column) -> Column:
    """Build a match outcome for the candidate at the 1-based ``position``, or a non-match if it is null."""
    index = (position - 1).cast("int")
    status = F.when(position.isNull(), NO_MATCHING).otherwise(MATCHED)
    best_match = F.coalesce(F.get("candidates", index), F.lit(NO_MATCHING))
    return _outcome(
        status, best_match, F.get("candidate_ids", index), score, justification
    )


def _build_error_outcome(error_column: str) -> Column:
    return _outcome(ERROR, ERROR, None, 0, F.concat(F.lit(ERROR_PREFIX), error_column))


def _outcome(*values: Column | str | int | None) -> Column:
    return F.struct(
        *(
            F.lit(value).alias(name)
            for name, value in zip(RESOLUTION_FIELDS, values, strict=True)
        )
    )
