"""DuckDB SQL reference implementations of the exact index and search queries."""

from exposurelink.plans.shared_sql import (
    PHRASE_SCORED_NEWS_CTES,
    REQUESTS_SUBQUERY,
    grams,
    acronym_sql,
    name_hits,
    normalize_name_sql,
    tokens,
)

_NORMALIZED_NAMES_CTES = f"""
named AS (SELECT id, name, {normalize_name_sql("name")} AS norm_name FROM company_names),
forms AS (SELECT norm_name, min(id) AS id, count(*) AS ids FROM named WHERE norm_name IS NOT NULL GROUP BY 1)"""

_SIMILAR_PAIRS_CTES = f"""{_NORMALIZED_NAMES_CTES},
form_grams AS (
    SELECT id, len(g) AS size, unnest(g) AS gram FROM (SELECT id, {grams("norm_name")} AS g FROM forms)
),
near AS (
    SELECT a.id AS id_a, b.id AS id_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM form_grams a JOIN form_grams b ON a.gram = b.gram AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING similarity >= 0.75
)"""


def usable_vectors(table: str) -> str:
    """Build a subquery of rows with a finite, nonzero, 32-dimensional ``embedding``, cast to doubles as ``v``."""
    return f"""(
    SELECT DISTINCT *, embedding::DOUBLE[] AS v FROM {table}
    WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
)"""


def _vector_search_sql(query_table: str, key_col: str) -> str:
    return f"""
WITH q AS MATERIALIZED {usable_vectors(query_table)}, c AS MATERIALIZED {usable_vectors("company_names")}
SELECT {key_col}, (row_number() OVER (PARTITION BY {key_col} ORDER BY similarity DESC, id))::INT AS rank,
    id AS company_id, name AS candidate, similarity
FROM (SELECT {key_col}, id, name, list_cosine_similarity(q.v, c.v) AS similarity FROM q, c)
QUALIFY rank <= 5
"""


def _name_search_sql(threshold: float) -> str:
    return f"""
WITH {name_hits("master_entities", threshold)}
SELECT request_id, rank, company_id, candidate, similarity FROM {REQUESTS_SUBQUERY} JOIN name_hits USING (master_entity)
"""


NAME_INDEX_BUILD = (
    f"WITH {_NORMALIZED_NAMES_CTES} SELECT *, {grams('norm_name')} AS grams FROM named"
)

NAME_SEARCH_TOP5 = _name_search_sql(0.5)

VECTOR_SEARCH_EXACT = _vector_search_sql("clearing_members", "lei")

# Expected results of the wide name search at full recall.
COMPLETE_WIDE_NAME_SEARCH = _name_search_sql(0.3)

ACRONYM_CANDIDATES = f"""
WITH listed AS (SELECT id, name, {acronym_sql("t")} AS acronym FROM (SELECT *, {tokens("name")} AS t FROM company_names))
SELECT request_id, acronym, count(*) AS company_count,
    list(id ORDER BY id)[:5] AS candidate_ids, list(name ORDER BY id)[:5] AS candidates
FROM {REQUESTS_SUBQUERY} JOIN listed ON acronym = {normalize_name_sql("master_entity")}
GROUP BY request_id, acronym
"""

DUPLICATE_COMPANY_NAMES = f"""
WITH {_SIMILAR_PAIRS_CTES}
SELECT id_a, id_b, a.norm_name AS name_a, b.norm_name AS name_b, a.ids AS count_a, b.ids AS count_b,
    similarity
FROM near JOIN forms a ON a.id = id_a JOIN forms b ON b.id = id_b WHERE id_a < id_b
"""

COMPANY_CLUSTERS = f"""
WITH RECURSIVE {_SIMILAR_PAIRS_CTES},
reach(id, other) AS (
    SELECT id, id FROM forms UNION SELECT id, id_b FROM reach JOIN near ON id_a = other
),
labelled AS (
    SELECT n.id, coalesce(min(other), n.id) AS cluster_id
    FROM named n LEFT JOIN forms f USING (norm_name) LEFT JOIN reach r ON r.id = f.id GROUP BY n.id
)
SELECT l.id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, c.name AS canonical_name
FROM labelled l JOIN company_names c ON c.id = cluster_id
"""

COMPANY_NEWS_MENTIONS = f"""
WITH {PHRASE_SCORED_NEWS_CTES}, {_NORMALIZED_NAMES_CTES},
texts AS (
    SELECT *, ' ' || array_to_string(t, ' ') || ' ' AS spaced, unnest(list_distinct(t)) AS word
    FROM (SELECT *, {tokens("headline")} AS t FROM news WHERE is_relevant = 1)
)
SELECT headline_id, norm_name, id AS company_id, ids AS company_count, exposure_asset, risk_priority
FROM texts JOIN forms ON word = split_part(norm_name, ' ', 1) AND contains(spaced, ' ' || norm_name || ' ')
"""
