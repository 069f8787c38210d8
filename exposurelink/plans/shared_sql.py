"""DuckDB SQL fragments shared by the reference queries, written for clarity rather than performance."""


def percent(count: str, total: str) -> str:
    """Return SQL for a percentage, rounded half up to two decimal places."""
    return f"CAST(((20000 * {count} + {total}) // (2 * {total}))::BIGINT * 0.01 AS DECIMAL(5, 2))"


def total(amount: str) -> str:
    """Return SQL that sums a monetary amount, defaulting to zero when there are no values."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(38, 2))"


def key(text: str) -> str:
    """Return SQL that normalizes text to a lowercase alphanumeric key."""
    return f"regexp_replace(lower({text}), '[^a-z0-9]', '', 'g')"


def words(text: str) -> str:
    """Return SQL that normalizes a headline or phrase to space-separated tokens."""
    return f"trim(regexp_replace(lower({text}), '[^a-z0-9/]+', ' ', 'g'))"


def tokens(name: str) -> str:
    """Return SQL that tokenizes a company name and drops legal suffixes."""
    return rf"""list_filter(regexp_extract_all(lower({name}), '[\pL\p{{Nd}}]+'),
        lambda w: w NOT IN ('inc', 'llc', 'ltd', 'plc', 'group', 'ag', 'gmbh', 'sa', 'corp'))"""


def normalize_name_sql(name: str) -> str:
    """Return SQL that normalizes a company name."""
    return f"nullif(array_to_string({tokens(name)}, ' '), '')"


def grams(norm_name: str) -> str:
    """Return SQL for the sorted, distinct character trigrams of a normalized name."""
    return f"""coalesce(list_sort(list_distinct(list_transform(
        range(length({norm_name})), lambda i: substr(' ' || {norm_name} || ' ', i + 1, 3)))), [])"""


def acronym_sql(token_list: str) -> str:
    """Return SQL for a token list's acronym, which is null for fewer than three tokens."""
    initials = f"array_to_string(list_transform({token_list}, lambda w: w[1]), '')"
    return f"CASE WHEN len({token_list}) >= 3 THEN {initials} END"


def json_object_or_null(raw_text: str) -> str:
    """Return SQL that yields the raw text if it is a single valid JSON object, otherwise null."""
    return f"CASE WHEN json_valid({raw_text}) THEN CASE WHEN json_type({raw_text}) = 'OBJECT' THEN {raw_text} END END"


RISK_PRIORITY_EXPR = """CASE WHEN is_relevant = 1 AND exposure_asset NOT IN ('None', 'N/A') THEN 'HIGH_PRIORITY'
    WHEN is_relevant = 1 AND exposure_asset IS NOT NULL THEN 'MEDIUM_PRIORITY' ELSE 'LOW_PRIORITY' END"""


def build_phrase_score_ctes(source: str) -> str:
    """Build CTEs that define ``news``: the rows of ``source`` classified by phrase matching."""
    return f"""
rules AS (
    SELECT {words("p.phrase")} AS phrase, asset, max(weight) AS weight
    FROM asset_phrases p WHERE {words("p.phrase")} <> '' GROUP BY 1, 2
),
hits AS (
    SELECT headline, phrase, asset, weight
    FROM (SELECT DISTINCT headline, ' ' || {words("headline")} || ' ' AS spaced FROM {source})
    JOIN rules ON contains(spaced, ' ' || phrase || ' ')
),
mentions AS (
    SELECT headline, asset, list(phrase ORDER BY phrase) AS phrases, sum(weight)::BIGINT AS score,
        (row_number() OVER (PARTITION BY headline ORDER BY sum(weight) DESC, asset))::INT AS rank
    FROM hits WHERE asset <> 'None' GROUP BY headline, asset
),
news AS (
    SELECT *, {RISK_PRIORITY_EXPR} AS risk_priority
    FROM (
        SELECT n.*,
            CASE WHEN n.headline IS NOT NULL THEN (h.headline IS NOT NULL)::INT END AS is_relevant,
            CASE WHEN h.headline IS NULL THEN 'N/A' ELSE coalesce(m.asset, 'None') END AS exposure_asset
        FROM {source} n
        LEFT JOIN (SELECT DISTINCT headline FROM hits) h ON h.headline = n.headline
        LEFT JOIN mentions m ON m.headline = n.headline AND m.rank = 1
    )
),
stories AS (SELECT * FROM news WHERE risk_priority = 'HIGH_PRIORITY')"""


PHRASE_SCORED_NEWS_CTES = build_phrase_score_ctes(
    "(SELECT DISTINCT * FROM news_headlines)"
)

ASSET_ALIASES_CTE = f"""
aliases AS (
    SELECT alias, min(asset) AS asset_class
    FROM (SELECT asset, unnest([{key("asset")}, {key("phrase")}]) AS alias FROM asset_phrases)
    WHERE asset <> 'None' AND alias <> '' GROUP BY alias
)"""


def name_hits(
    source: str, threshold: float = 0.5, register: str = "company_names"
) -> str:
    """Build CTEs that define ``name_hits``: the top five companies per ``master_entity`` by trigram similarity."""
    return f"""
asked_grams AS (
    SELECT master_entity, len(g) AS size, unnest(g) AS gram
    FROM (SELECT master_entity, {grams("form")} AS g
          FROM (SELECT DISTINCT master_entity, {normalize_name_sql("master_entity")} AS form FROM {source}))
),
listed_grams AS (
    SELECT id, len(g) AS size, unnest(g) AS gram
    FROM (SELECT id, {grams("form")} AS g FROM (SELECT id, {normalize_name_sql("name")} AS form FROM {register}))
),
name_hits AS (
    SELECT master_entity, id AS company_id, name AS candidate, similarity,
        (row_number() OVER (PARTITION BY master_entity ORDER BY similarity DESC, id))::INT AS rank
    FROM (
        SELECT master_entity, id, count(*) / (a.size + l.size - count(*)) AS similarity
        FROM asked_grams a JOIN listed_grams l USING (gram) GROUP BY master_entity, id, a.size, l.size
    ) JOIN {register} USING (id)
    WHERE similarity >= {threshold}::DOUBLE
    QUALIFY rank <= 5
)"""


def rule_scores_sql(pairs: str) -> str:
    """Build a query that adds a rule-based match ``score`` to each ``master_entity`` and ``candidate`` pair."""
    stopword_filter = "lambda w: w NOT IN ('holdings', 'international', 'company')"
    return f"""
    SELECT *, CASE
        WHEN coalesce(len(a) * len(b), 0) = 0 THEN 1
        WHEN trim(lower(master_entity), ' ') = trim(lower(candidate), ' ') THEN 5
        WHEN a = b THEN 4
        WHEN list_filter(a, {stopword_filter}) = nullif(list_filter(b, {stopword_filter}), []) THEN 3
        WHEN len(a) = 1 AND a[1] = {acronym_sql("b")} OR len(b) = 1 AND b[1] = {acronym_sql("a")} THEN 3
        WHEN len(a) = len(b) AND list_bool_and(list_transform(list_zip(a, b), lambda p:
            p[1] = p[2] OR least(length(p[1]), length(p[2])) >= 5 AND {edit_distance_sql("p[1]", "p[2]")} = 1)) THEN 2
        ELSE 1 END AS score
    FROM (SELECT *, {tokens("master_entity")} AS a, {tokens("candidate")} AS b FROM {pairs})"""


def edit_distance_sql(left: str, right: str) -> str:
    """Return SQL for edit distance in code points. DuckDB counts bytes, so both strings are first mapped to ASCII."""
    alphabet = f"array_to_string(list_sort(list_distinct(string_split({left} || {right}, ''))), '')"
    ascii_chars = (
        "array_to_string(list_transform(range(1, 128), lambda c: chr(c::INT)), '')"
    )
    return f"levenshtein(translate({left}, {alphabet}, {ascii_chars}), translate({right}, {alphabet}, {ascii_chars}))"


def build_resolution_ctes(source: str, register: str = "company_names") -> str:
    """Build CTEs that define ``resolved``: the rows of ``source`` with their entity resolution results."""
    return f"""{name_hits(source, register=register)},
judged AS (
    SELECT master_entity, list(candidate ORDER BY rank) AS candidates, max(score) AS best,
        list(company_id ORDER BY rank) AS candidate_ids, list(score) AS scores,
        first(candidate ORDER BY score DESC, rank) AS winner,
        first(company_id ORDER BY score DESC, rank) AS winner_id
    FROM ({rule_scores_sql("name_hits")}) GROUP BY master_entity
),
resolved AS (
    SELECT s.*, coalesce(candidates, []) AS candidates,
        CASE WHEN best > 1 THEN 'matched' WHEN best = 1 THEN 'no_matching' ELSE 'no_candidates' END AS status,
        CASE WHEN best > 1 THEN winner ELSE status END AS best_match,
        CASE WHEN best > 1 THEN winner_id END AS company_id,
        coalesce(best, 0) AS score
    FROM {source} s LEFT JOIN judged j ON j.master_entity = s.master_entity
)"""


REQUESTS_SUBQUERY = (
    "(SELECT DISTINCT request_id, master_entity, requested_at FROM master_entities)"
)
