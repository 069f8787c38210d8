"""DuckDB SQL reference implementations of the exact entity resolution queries."""

from exposurelink.functions.names import MATCH_REASONS
from exposurelink.operators.aliases import FORMER_NAME_REASON, TRADING_NAME_REASON
from exposurelink.plans.register_sql import COMPANY_LOG_COMPACTION, NAME_HISTORY_CTES
from exposurelink.plans.shared_sql import (
    REQUESTS_SUBQUERY,
    json_object_or_null,
    edit_distance_sql,
    grams,
    acronym_sql,
    normalize_name_sql,
    build_resolution_ctes,
    rule_scores_sql,
    tokens,
)
from exposurelink.plans.streams_sql import NAME_INDEX_SYNC
from exposurelink.vocabulary import NO_CANDIDATES_REASON

_REASON_WHEN_CLAUSES = " ".join(
    f"WHEN {score} THEN '{reason}'" for score, reason in MATCH_REASONS.items()
)
_JUSTIFICATION_EXPR = f"CASE score {_REASON_WHEN_CLAUSES} ELSE '{NO_CANDIDATES_REASON}' END AS justification"

_VALIDATED_MATCH_REPLIES_CTES = f"""
opened AS (
    SELECT *, o ->> 'best_match' AS named, o ->> 'score' AS points, o ->> 'justification' AS why
    FROM (SELECT DISTINCT *, {json_object_or_null("reply")} AS o FROM match_replies)
),
checked AS (
    SELECT *, CASE
        WHEN reply IS NULL THEN 'no_reply'
        WHEN o IS NULL THEN 'malformed'
        WHEN named IS NULL OR points IS NULL OR why IS NULL THEN 'missing_field'
        WHEN json_type(o, '$.best_match') <> 'VARCHAR' OR json_type(o, '$.justification') <> 'VARCHAR'
            OR json_type(o, '$.score') NOT IN ('BIGINT', 'UBIGINT') THEN 'wrong_type'
        WHEN points NOT IN ('1', '2', '3', '4', '5') THEN 'out_of_range'
        WHEN named = 'no_matching' OR list_contains(candidates, named) THEN 'ok'
        ELSE 'not_a_candidate' END AS verdict,
        CASE verdict WHEN 'ok' THEN named END AS best_match,
        CASE verdict WHEN 'ok' THEN try_cast(points AS INT) END AS score,
        CASE verdict WHEN 'ok' THEN why END AS justification
    FROM opened
)"""

ENTITY_RESOLUTION = f"""
WITH {build_resolution_ctes(REQUESTS_SUBQUERY)}
SELECT * EXCLUDE (requested_at), {_JUSTIFICATION_EXPR} FROM resolved
"""

ENTITY_RESOLUTION_WITH_ALIASES = f"""
WITH {NAME_HISTORY_CTES},
present AS (SELECT id, name, {tokens("name")} AS t FROM history WHERE valid_to IS NULL),
{build_resolution_ctes(REQUESTS_SUBQUERY, "present")},
aliases AS (
    SELECT {acronym_sql("t")} AS alias, id, name, 3 AS points, '{MATCH_REASONS[3]}' AS why FROM present
    UNION ALL
    SELECT {normalize_name_sql("h.name")}, id, p.name, 4, '{FORMER_NAME_REASON}'
    FROM history h JOIN present p USING (id) WHERE {normalize_name_sql("h.name")} IS DISTINCT FROM {normalize_name_sql("p.name")}
    UNION ALL
    SELECT {normalize_name_sql("alias_name")}, id, name, 4, '{TRADING_NAME_REASON}'
    FROM company_aliases JOIN present ON id = company_id
),
offers AS (
    SELECT * FROM aliases
    QUALIFY count(DISTINCT id) OVER (PARTITION BY alias) = 1
        AND row_number() OVER (PARTITION BY alias ORDER BY points DESC, why DESC) = 1
)
SELECT request_id, master_entity, if(id IS NULL, status, 'matched') AS status,
    if(id IS NULL, best_match, name) AS best_match, coalesce(id, company_id) AS company_id,
    coalesce(points, score) AS score, coalesce(why, justification) AS justification
FROM (SELECT *, {normalize_name_sql("master_entity")} AS form, {_JUSTIFICATION_EXPR} FROM resolved)
LEFT JOIN offers ON alias = form AND points > score
"""

STALE_RESOLUTIONS = f"""
WITH stale AS (
    SELECT request_id, master_entity, company_id, best_match, score,
        if(net_effect = 'delete', 'deleted', 'renamed') AS reason, name AS current_name, commit_version
    FROM ({ENTITY_RESOLUTION}) JOIN ({COMPANY_LOG_COMPACTION}) ON id = company_id
    WHERE net_effect IN ('update', 'delete')
),
renewed AS (
    WITH present AS ({NAME_INDEX_SYNC}), {build_resolution_ctes("(SELECT request_id, master_entity FROM stale)", "present")}
    SELECT request_id, status AS new_status, best_match AS new_best_match, company_id AS new_company_id,
        score AS new_score
    FROM resolved
)
SELECT * FROM stale JOIN renewed USING (request_id)
"""

MATCH_REPLY_VALIDATION = f"""
WITH {_VALIDATED_MATCH_REPLIES_CTES}
SELECT reply_id, request_id, verdict, best_match, score, justification FROM checked
"""

ENTITY_RESOLUTION_FROM_REPLIES = f"""
WITH {_VALIDATED_MATCH_REPLIES_CTES},
final_attempts AS (
    SELECT *, CASE WHEN error_text IS NOT NULL THEN 'error'
                   WHEN coalesce(len(candidates), 0) = 0 THEN 'no_candidates'
                   WHEN verdict <> 'ok' THEN 'error' END AS fallback
    FROM checked
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY replied_at DESC, reply_id DESC) = 1
)
SELECT request_id, master_entity, coalesce(candidates, []) AS candidates,
    coalesce(fallback, CASE best_match WHEN 'no_matching' THEN best_match ELSE 'matched' END) AS status,
    coalesce(fallback, best_match) AS best_match,
    CASE WHEN fallback IS NULL THEN score ELSE 0 END AS score,
    CASE fallback WHEN 'error' THEN 'Error occurred: ' || coalesce(error_text, verdict)
        WHEN 'no_candidates' THEN '{NO_CANDIDATES_REASON}' ELSE justification END AS justification
FROM {REQUESTS_SUBQUERY} JOIN final_attempts USING (request_id)
"""

CANDIDATE_ADJUDICATION = f"""
WITH attempts AS (
    SELECT DISTINCT reply_id, request_id, master_entity, candidates
    FROM match_replies JOIN {REQUESTS_SUBQUERY} USING (request_id)
),
listed AS (
    SELECT reply_id, master_entity, unnest(candidates) AS candidate, generate_subscripts(candidates, 1) AS place
    FROM attempts
),
judged AS (
    SELECT reply_id, max(score) AS best, first(candidate ORDER BY score DESC, place) AS winner
    FROM ({rule_scores_sql("listed")}) GROUP BY reply_id
)
SELECT reply_id, request_id,
    CASE WHEN best > 1 THEN winner WHEN best = 1 THEN 'no_matching' ELSE 'no_candidates' END AS best_match,
    coalesce(best, 0) AS score, {_JUSTIFICATION_EXPR}
FROM attempts LEFT JOIN judged USING (reply_id)
"""

ADJUDICATOR_AGREEMENT = f"""
WITH {_VALIDATED_MATCH_REPLIES_CTES}
SELECT r.score AS rule_score, count(*) AS attempt_count,
    count(*) FILTER (m.best_match = r.best_match) AS agreed_count,
    count(*) FILTER (m.best_match NOT IN (r.best_match, 'no_matching')) AS other_match_count,
    attempt_count - agreed_count - other_match_count AS no_match_count,
    agreed_count / attempt_count AS agreement
FROM ({CANDIDATE_ADJUDICATION}) r JOIN checked m USING (reply_id)
WHERE verdict = 'ok' AND error_text IS NULL AND r.score > 0
GROUP BY r.score
"""

CANDIDATE_FEATURES = f"""
WITH pairs AS (
    SELECT DISTINCT request_id, company_id, {tokens("master_entity")} AS a, {tokens("name")} AS b
    FROM match_labels JOIN {REQUESTS_SUBQUERY} USING (request_id) JOIN company_names ON id = company_id
),
comparable AS (
    SELECT *, {grams("x")} AS gx, {grams("y")} AS gy, {edit_distance_sql("x", "y")}::INT AS edit_distance
    FROM (SELECT *, array_to_string(a, ' ') AS x, array_to_string(b, ' ') AS y FROM pairs)
    WHERE len(a) > 0 AND len(b) > 0
),
features AS (
    SELECT request_id, company_id, x = y AS same_norm,
        coalesce(x = {acronym_sql("b")} OR y = {acronym_sql("a")}, false) AS is_acronym,
        list_has_all(b, a) AS tokens_contained,
        edit_distance,
        edit_distance / greatest(length(x), length(y)) AS edit_ratio,
        len(list_intersect(gx, gy)) / len(list_distinct(gx || gy)) AS gram_similarity
    FROM comparable
)
SELECT * EXCLUDE (a, b) FROM pairs LEFT JOIN features USING (request_id, company_id)
"""

RESOLUTION_QUALITY = f"""
WITH {build_resolution_ctes(REQUESTS_SUBQUERY)},
decided AS (
    SELECT request_id, company_id, same_entity FROM match_labels WHERE same_entity IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY request_id, company_id ORDER BY labelled_at DESC, label_id DESC) = 1
),
findable AS (SELECT DISTINCT request_id, true AS has_match FROM decided WHERE same_entity = 1)
SELECT status, score, count(*) AS request_count,
    count(*) FILTER (same_entity = 1) AS confirmed_count,
    count(*) FILTER (same_entity = 0) AS refuted_count,
    count(*) FILTER (status <> 'matched' AND has_match) AS missed_count,
    confirmed_count / nullif(confirmed_count + refuted_count, 0) AS "precision"
FROM resolved LEFT JOIN decided USING (request_id, company_id) LEFT JOIN findable USING (request_id)
GROUP BY status, score
"""
