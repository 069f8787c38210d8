"""DuckDB SQL equivalents of the exact exposure and impact queries."""

from exposurelink.plans.shared_sql import (
    ASSET_ALIASES_CTE,
    PHRASE_SCORED_NEWS_CTES,
    json_object_or_null,
    key,
    normalize_name_sql,
    build_resolution_ctes,
    total,
)

_BOOK_CTES = f"""{ASSET_ALIASES_CTE},
positions AS (SELECT DISTINCT *, {key("exposure_type")} AS kind FROM member_exposures),
book AS (
    SELECT exposure_id, lei, m.member_name, asset_class,
        CASE WHEN kind IN ('long', 'longvol') THEN 'Long'
             WHEN kind IN ('short', 'shortvol') THEN 'Short' END AS side,
        CASE WHEN kind IN ('long', 'short') THEN 'Outright'
             WHEN kind IN ('longvol', 'shortvol') THEN 'Vol' END AS instrument,
        exposure_value, p.member_name AS reported_name
    FROM positions p JOIN clearing_members m USING (lei) LEFT JOIN aliases ON alias = {key("exposure_asset")}
)"""

NEWS_AND_HOLDINGS_CTES = f"""{PHRASE_SCORED_NEWS_CTES}, {_BOOK_CTES},
holdings AS (
    SELECT lei, member_name, asset_class, {total("exposure_value")} AS held FROM book GROUP BY 1, 2, 3
)"""

EXPOSURE_BOOK = f"WITH {_BOOK_CTES} SELECT * EXCLUDE (reported_name) FROM book"

EXPOSURE_VALIDATION = f"""
WITH {_BOOK_CTES}
SELECT exposure_id, lei, list_filter([
    CASE WHEN coalesce(trim(member_name, ' '), '') = '' THEN 'missing_name' END,
    CASE WHEN lei IS NULL OR NOT regexp_full_match(lei, '[A-Z0-9]{{20}}') THEN 'bad_lei'
         WHEN lei NOT IN (SELECT lei FROM clearing_members) THEN 'unknown_member' END,
    CASE WHEN coalesce(trim(exposure_asset, ' '), '') = '' THEN 'missing_asset' END,
    CASE WHEN coalesce(kind, '') NOT IN ('long', 'short', 'longvol', 'shortvol') THEN 'bad_type' END,
    CASE WHEN coalesce(exposure_value, -1) < 0 THEN 'bad_value' END
], lambda fault: fault IS NOT NULL) AS faults
FROM positions WHERE len(faults) > 0
"""

EXPOSURE_BY_SIDE = f"""
WITH {_BOOK_CTES}
SELECT asset_class, side, instrument, count(*) AS position_count, count(DISTINCT lei) AS member_count,
    {total("exposure_value")} AS total_exposure, max(exposure_value) AS largest_exposure
FROM book GROUP BY 1, 2, 3
"""

ASSET_KEY_COVERAGE = f"""
WITH {_BOOK_CTES},
named AS (
    SELECT 'news_only' AS source, reply ->> 'exposure_asset' AS spelling
    FROM (SELECT DISTINCT reply_id, {json_object_or_null("asset_pred_raw")} AS reply FROM headline_replies)
    WHERE json_type(reply, '$.exposure_asset') = 'VARCHAR' AND spelling NOT IN ('None', 'N/A')
    UNION ALL
    SELECT 'exposures_only', exposure_asset FROM positions WHERE exposure_asset IS NOT NULL
)
SELECT coalesce(asset_class, {key("spelling")}) AS asset_key, min(source) AS found_in, count(*) AS row_count,
    list_sort(list(DISTINCT spelling)) AS spellings
FROM named LEFT JOIN aliases ON alias = {key("spelling")}
GROUP BY 1 HAVING count(DISTINCT source) = 1
"""

MEMBER_NAME_CONFLICTS = f"""
WITH {_BOOK_CTES}
SELECT norm_name, lei, member_name AS listed_name, count(*) OVER (PARTITION BY norm_name) AS lei_count,
    count(*) AS position_count, {total("exposure_value")} AS total_exposure
FROM (SELECT *, {normalize_name_sql("reported_name")} AS norm_name FROM book)
WHERE norm_name IS NOT NULL GROUP BY 1, 2, 3 QUALIFY lei_count > 1
"""

NEWS_EXPOSURE_IMPACT = f"""
WITH {NEWS_AND_HOLDINGS_CTES}
SELECT headline_id, headline, is_relevant, exposure_asset, lei, member_name, held AS exposure_value
FROM news
LEFT JOIN holdings ON asset_class = CASE risk_priority WHEN 'HIGH_PRIORITY' THEN exposure_asset END
"""

AFFECTED_MEMBERS = f"""
WITH {NEWS_AND_HOLDINGS_CTES},
members AS (
    SELECT lei, member_name, list_sort(list(DISTINCT asset_class)) AS assets,
        {total("exposure_value")} AS total_exposure,
        {total("CASE side WHEN 'Long' THEN exposure_value END")} AS long_exposure,
        {total("CASE side WHEN 'Short' THEN exposure_value END")} AS short_exposure
    FROM book WHERE asset_class IN (SELECT exposure_asset FROM stories) GROUP BY 1, 2
)
SELECT lei, member_name, assets,
    (SELECT count(DISTINCT headline) FROM stories WHERE list_contains(assets, exposure_asset))
        AS headline_count,
    total_exposure, long_exposure, short_exposure
FROM members
"""

HEADLINE_EXPOSURE_AT_RISK = f"""
WITH {NEWS_AND_HOLDINGS_CTES}
SELECT headline, exposure_asset, headline_count, count(lei) AS member_count,
    {total("held")} AS total_exposure,
    first(lei ORDER BY held DESC, lei) AS top_lei, max(held) AS top_exposure
FROM (SELECT headline, exposure_asset, count(*) AS headline_count FROM stories GROUP BY ALL)
LEFT JOIN holdings ON asset_class = exposure_asset
GROUP BY 1, 2, 3
"""

TOP_MEMBERS_PER_ASSET = f"""
WITH {NEWS_AND_HOLDINGS_CTES}
SELECT asset_class, (row_number() OVER (PARTITION BY asset_class ORDER BY held DESC, lei))::INT AS rank,
    lei, member_name, held AS exposure_value,
    held::DOUBLE / nullif(sum(held) OVER (PARTITION BY asset_class), 0)::DOUBLE AS share
FROM holdings WHERE asset_class IN (SELECT exposure_asset FROM stories) QUALIFY rank <= 5
"""

DAILY_MEMBER_IMPACT = f"""
WITH {NEWS_AND_HOLDINGS_CTES},
days AS (
    SELECT coalesce(published_at, received_at)::DATE AS news_date, exposure_asset AS asset_class,
        count(DISTINCT headline) AS texts
    FROM stories GROUP BY ALL
)
SELECT news_date, lei, count(*)::INT AS asset_count, sum(texts)::BIGINT AS headline_count,
    {total("held")} AS exposure_hit, sum(held)::DOUBLE / nullif(whole, 0)::DOUBLE AS book_share
FROM days JOIN holdings USING (asset_class)
JOIN (SELECT lei, sum(held) AS whole FROM holdings GROUP BY lei) USING (lei)
GROUP BY news_date, lei, whole
"""

ASSET_NEWS_BURSTS = f"""
WITH {NEWS_AND_HOLDINGS_CTES},
days AS (
    SELECT coalesce(published_at, received_at)::DATE AS news_date, exposure_asset,
        count(DISTINCT headline) AS headline_count
    FROM stories GROUP BY ALL
),
compared AS (
    SELECT d.*, coalesce(sum(e.headline_count) FILTER (e.news_date >= d.news_date - 14), 0)
        / least(max(d.news_date - e.news_date), 14) AS usual_count
    FROM days d JOIN days e ON e.exposure_asset = d.exposure_asset AND e.news_date < d.news_date GROUP BY ALL
)
SELECT c.*, count(lei) AS member_count, {total("held")} AS total_exposure
FROM compared c LEFT JOIN holdings ON asset_class = exposure_asset
WHERE headline_count >= 2 * usual_count GROUP BY ALL
"""

RESOLVED_ENTITY_EXPOSURE = f"""
WITH {NEWS_AND_HOLDINGS_CTES},
touched AS (
    SELECT lei, reported_name AS master_entity, exposure_value
    FROM book WHERE asset_class IN (SELECT exposure_asset FROM stories)
), {build_resolution_ctes("touched")}
SELECT lei, company_id, CASE status WHEN 'matched' THEN best_match END AS company_name,
    count(DISTINCT master_entity) AS spelling_count, count(*) AS position_count,
    {total("exposure_value")} AS total_exposure
FROM resolved GROUP BY 1, 2, 3
"""

ORPHAN_POSITION_RESOLUTION = f"""
WITH orphans AS (
    SELECT DISTINCT exposure_id, lei AS reported_lei, member_name AS master_entity, exposure_asset, exposure_value
    FROM member_exposures ANTI JOIN clearing_members USING (lei)
),
members AS (SELECT lei AS id, member_name AS name FROM clearing_members),
{build_resolution_ctes("orphans", "members")}
SELECT exposure_id, reported_lei, master_entity AS reported_name, exposure_asset, exposure_value,
    coalesce(candidate_ids, []) AS candidate_leis, if(is_tied, 'ambiguous', status) AS status,
    if(is_tied, NULL, company_id) AS lei, best_match, score
FROM resolved LEFT JOIN (
    SELECT master_entity, candidate_ids, best > 1 AND len(list_filter(scores, lambda s: s = best)) > 1 AS is_tied
    FROM judged
) USING (master_entity)
"""
