"""DuckDB SQL reference implementations of the classifier request and reply queries."""

from exposurelink.functions.prompts import ASSET_INSTRUCTION, RELEVANCE_INSTRUCTION
from exposurelink.plans.shared_sql import (
    PHRASE_SCORED_NEWS_CTES,
    RISK_PRIORITY_EXPR,
    json_object_or_null,
    percent,
)
from exposurelink.vocabulary import ASSET_CLASSES

VALIDATED_REPLIES_CTES = f"""
opened AS (
    SELECT *, r ->> 'relevant' AS digit, a ->> 'exposure_asset' AS class
    FROM (SELECT DISTINCT *, {json_object_or_null("relevance_pred_raw")} AS r, {json_object_or_null("asset_pred_raw")} AS a
          FROM headline_replies)
),
checked AS (
    SELECT *,
        CASE WHEN relevance_pred_raw IS NULL THEN 'no_reply' WHEN r IS NULL THEN 'malformed'
             WHEN digit IS NULL THEN 'missing_field' WHEN digit IN ('0', '1') THEN 'ok'
             ELSE 'bad_value' END AS relevance_verdict,
        CASE digit WHEN '0' THEN 0 WHEN '1' THEN 1 END AS is_relevant,
        CASE WHEN is_relevant IS DISTINCT FROM 1 THEN 'not_asked' WHEN asset_pred_raw IS NULL THEN 'no_reply'
             WHEN a IS NULL THEN 'malformed' WHEN class IS NULL THEN 'missing_field'
             WHEN class IN {ASSET_CLASSES} THEN 'ok' ELSE 'bad_value' END AS asset_verdict,
        CASE asset_verdict WHEN 'not_asked' THEN 'N/A' WHEN 'ok' THEN class END AS exposure_asset,
        is_relevant IS NOT NULL AND exposure_asset IS NOT NULL AS parse_ok
    FROM opened
),
sound AS (
    SELECT *,
        row_number() OVER (PARTITION BY endpoint, headline ORDER BY replied_at DESC, reply_id DESC) AS age
    FROM checked WHERE parse_ok AND headline IS NOT NULL
)"""

_ANSWERED_HEADLINES_CTES = f"""{VALIDATED_REPLIES_CTES},
final_attempts AS (
    SELECT *, count(*) OVER (PARTITION BY endpoint, headline) AS attempts FROM checked
    QUALIFY row_number() OVER (PARTITION BY endpoint, headline ORDER BY replied_at DESC, reply_id DESC) = 1
),
answered AS (
    SELECT *, {RISK_PRIORITY_EXPR} AS risk_priority
    FROM (
        SELECT n.*, is_relevant, attempts, error_text,
            CASE WHEN is_relevant = 1 THEN f.exposure_asset ELSE 'N/A' END AS exposure_asset
        FROM (SELECT DISTINCT * FROM news_headlines) n
        LEFT JOIN final_attempts f ON f.headline = n.headline AND f.endpoint = 'small_model'
    )
)"""

RELEVANCE_REQUESTS = f"""
SELECT DISTINCT headline_id, '{RELEVANCE_INSTRUCTION} ' || headline AS prompt FROM news_headlines
"""

ASSET_REQUESTS = f"""
WITH {_ANSWERED_HEADLINES_CTES}
SELECT headline, count(*) AS headline_count, '{ASSET_INSTRUCTION} ' || headline AS prompt
FROM answered WHERE is_relevant = 1 GROUP BY headline
"""

BATCH_SCORER_WITH_ERRORS = """
WITH judged AS (
    SELECT DISTINCT headline_id, contains(headline, '%')::INT AS digit,
        CASE WHEN coalesce(trim(headline, ' '), '') = '' THEN 'empty input'
             WHEN length(headline) > 512 THEN 'input too long' END AS failure
    FROM news_headlines
)
SELECT headline_id,
    CASE WHEN failure IS NULL THEN '{"relevant":"' || digit || '"}' END AS relevance_pred_raw,
    CASE WHEN failure IS NULL THEN digit END AS is_relevant,
    'Error occurred: ' || failure AS error_text
FROM judged
"""

HEADLINE_REPLY_VALIDATION = f"""
WITH {VALIDATED_REPLIES_CTES}
SELECT reply_id, relevance_verdict, is_relevant, asset_verdict, exposure_asset, parse_ok FROM checked
"""

RISK_ANALYSIS_FROM_REPLIES = f"""
WITH {_ANSWERED_HEADLINES_CTES}
SELECT headline_id, headline, is_relevant, exposure_asset, risk_priority, now() AS analysis_timestamp
FROM answered
"""

RELEVANCE_STATS = f"""
WITH {_ANSWERED_HEADLINES_CTES}
SELECT is_relevant, count(*) AS count, {percent("count(*)", "sum(count(*)) OVER ()")} AS percentage
FROM answered GROUP BY is_relevant
"""

SUMMARY_STATS = f"""
WITH {_ANSWERED_HEADLINES_CTES}
SELECT 'Total Headlines' AS metric, count(*) AS count FROM answered
UNION ALL
SELECT 'Relevant Headlines', sum((is_relevant IS NOT DISTINCT FROM 1)::INT)::BIGINT FROM answered
UNION ALL
SELECT 'Headlines with Asset Mapping', sum((risk_priority = 'HIGH_PRIORITY')::INT)::BIGINT FROM answered
"""

ASSET_DISTRIBUTION = f"""
WITH {_ANSWERED_HEADLINES_CTES}
SELECT exposure_asset, count(*) AS headline_count,
    {percent("count(*)", "sum(count(*)) OVER ()")} AS percentage,
    (row_number() OVER (ORDER BY count(*) DESC, exposure_asset NULLS LAST))::INT AS rank
FROM answered WHERE is_relevant = 1 GROUP BY exposure_asset
"""

PRIORITY_RANKED_REPORT = f"""
WITH {_ANSWERED_HEADLINES_CTES}
SELECT headline_id, headline, exposure_asset, risk_priority,
    list_position(['HIGH_PRIORITY', 'MEDIUM_PRIORITY', 'LOW_PRIORITY'], risk_priority)::INT AS priority_rank,
    row_number() OVER (ORDER BY priority_rank, headline NULLS FIRST, headline_id) AS report_position
FROM answered
"""

RESCORE_BACKLOG = f"""
WITH {_ANSWERED_HEADLINES_CTES}
SELECT headline,
    CASE WHEN attempts IS NULL THEN 'never_scored' WHEN error_text IS NOT NULL THEN 'call_failed'
         WHEN is_relevant IS NULL THEN 'bad_relevance' ELSE 'bad_asset' END AS reason,
    coalesce(attempts, 0) AS attempt_count, count(*) AS headline_count, min(received_at) AS waiting_since
FROM answered WHERE headline IS NOT NULL AND (is_relevant IS NULL OR exposure_asset IS NULL) GROUP BY ALL
"""

REPLY_DISAGREEMENT = f"""
WITH {VALIDATED_REPLIES_CTES},
outcomes AS (SELECT endpoint, headline, exposure_asset, count(*) AS n, min(age) AS age FROM sound GROUP BY ALL)
SELECT endpoint, headline, sum(n)::BIGINT AS attempt_count, count(*)::INT AS outcome_count,
    first(exposure_asset ORDER BY n DESC, exposure_asset) AS majority_outcome, max(n) AS majority_count,
    first(exposure_asset ORDER BY age) AS latest_outcome
FROM outcomes GROUP BY endpoint, headline HAVING count(*) > 1
"""

ENDPOINT_AGREEMENT = f"""
WITH {VALIDATED_REPLIES_CTES}
SELECT s.exposure_asset AS small_outcome, l.exposure_asset AS large_outcome, count(*) AS text_count,
    {percent("count(*)", "sum(count(*)) OVER ()")} AS percentage
FROM sound s JOIN sound l USING (headline)
WHERE s.endpoint = 'small_model' AND l.endpoint = 'large_model' AND s.age = 1 AND l.age = 1
GROUP BY 1, 2
"""

RELEVANCE_SCORER_QUALITY = f"""
WITH {_ANSWERED_HEADLINES_CTES}, {PHRASE_SCORED_NEWS_CTES},
scorers AS (SELECT unnest(['phrases', 'small_model', 'large_model']) AS scorer),
predictions AS (
    SELECT scorer, relevant, CASE scorer WHEN 'phrases' THEN n.is_relevant ELSE f.is_relevant END AS guess
    FROM scorers
    LEFT JOIN news n ON relevant IN (0, 1)
    LEFT JOIN final_attempts f ON f.headline = n.headline AND f.endpoint = scorer
)
SELECT scorer,
    count(*) FILTER (guess = 1 AND relevant = 1) AS tp, count(*) FILTER (guess = 1 AND relevant = 0) AS fp,
    count(*) FILTER (guess = 0 AND relevant = 1) AS fn, count(*) FILTER (guess = 0 AND relevant = 0) AS tn,
    count(relevant) FILTER (guess IS NULL) AS unscored,
    (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
    tp / nullif(tp + fp, 0) AS "precision",
    tp / nullif(tp + fn, 0) AS recall
FROM predictions GROUP BY scorer
"""
