"""DuckDB SQL equivalents of the upload queries."""

from exposurelink.plans.shared_sql import (
    ASSET_ALIASES_CTE,
    key,
    build_phrase_score_ctes,
    total,
)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

_PARSED_LINES_CTES = rf"""
cut AS (
    SELECT *,
        regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),)+') AND NOT regexp_matches(line_text, '[\r\n]')
            AS well_formed,
        list_transform(regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1),
            lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
    FROM upload_lines
),
lines AS (
    SELECT *, CASE
        WHEN dataset NOT IN ('exposures', 'headlines') THEN 'rejected'
        WHEN trim(line_text, ' ') = '' OR line_text = CASE dataset WHEN 'headlines' THEN 'Headline,Relevant'
            ELSE 'Member_Name,LEI,Exposure_Asset,Exposure_Type,Exposure_Value' END THEN 'skipped'
        WHEN well_formed AND dataset = 'headlines' AND len(f) = 2 AND f[2] IN ('0', '1', '') THEN 'loaded'
        WHEN well_formed AND dataset = 'exposures' AND len(f) = 5 AND NOT list_contains(f, '')
            AND regexp_full_match(f[5], '-?[0-9]{{1,16}}(\.[0-9]{{1,2}})?') THEN 'loaded'
        ELSE 'rejected' END AS outcome
    FROM cut
),
uploaded_positions AS (
    SELECT file_name, f[1] AS member_name, f[2] AS lei, f[3] AS exposure_asset, f[4] AS exposure_type,
        try_cast(f[5] AS DECIMAL(18, 2)) AS exposure_value
    FROM lines WHERE dataset = 'exposures' AND outcome = 'loaded'
),
uploaded_headlines AS (
    SELECT file_name, nullif(f[1], '') AS headline, try_cast(f[2] AS INT) AS relevant
    FROM lines WHERE dataset = 'headlines' AND outcome = 'loaded'
)"""

EXPOSURES_CSV_LOAD = f"WITH {_PARSED_LINES_CTES} SELECT * FROM uploaded_positions"

HEADLINES_CSV_LOAD = f"WITH {_PARSED_LINES_CTES} SELECT * FROM uploaded_headlines"

UPLOAD_AUDIT = f"""
WITH {_PARSED_LINES_CTES}
SELECT file_name, dataset, count(*) AS line_count,
    count(*) FILTER (outcome = 'skipped') AS skipped_count,
    count(*) FILTER (outcome = 'loaded') AS loaded_count,
    count(*) FILTER (outcome = 'rejected') AS rejected_count,
    min(line_no) FILTER (outcome = 'rejected') AS first_rejected_line
FROM lines GROUP BY file_name, dataset
"""

UPLOADS_TO_MEMBER_IMPACT = f"""
WITH {_PARSED_LINES_CTES}, {build_phrase_score_ctes("uploaded_headlines")}, {ASSET_ALIASES_CTE}
SELECT asset_class AS exposure_asset, lei, m.member_name, headline_count, count(*) AS position_count,
    {total("p.exposure_value")} AS exposure_value
FROM uploaded_positions p
JOIN clearing_members m USING (lei)
JOIN aliases ON alias = {key("p.exposure_asset")}
JOIN (SELECT exposure_asset AS asset_class, count(*) AS headline_count FROM stories GROUP BY 1)
    USING (asset_class)
GROUP BY 1, 2, 3, 4
"""
