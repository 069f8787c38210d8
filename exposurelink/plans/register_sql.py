"""DuckDB SQL reference implementations of the company register queries."""

from exposurelink.plans.shared_sql import REQUESTS_SUBQUERY, normalize_name_sql

_LATEST_SNAPSHOT_CTE = """
supplied AS (
    SELECT id, name FROM company_extract WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, name DESC NULLS LAST) = 1
)"""

LATEST_CHANGES_CTES = """
changes AS (
    SELECT DISTINCT id, commit_version, change_id, change_type = 'delete' AS is_deleted,
        CASE WHEN change_type <> 'delete' THEN name END AS name
    FROM company_changes WHERE change_type IN ('insert', 'update_postimage', 'delete')
),
deciding AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS change_count FROM changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_version DESC, change_id DESC) = 1
)"""

NAME_HISTORY_CTES = f"""{LATEST_CHANGES_CTES},
states AS (
    SELECT id, 0 AS valid_from, false AS is_deleted, name FROM company_names
    UNION ALL
    SELECT id, commit_version, is_deleted, name FROM changes WHERE commit_version > 0
    QUALIFY row_number() OVER (PARTITION BY id, commit_version ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY id ORDER BY valid_from)
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER w OR name IS DISTINCT FROM lag(name) OVER w
),
history AS (
    SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, name
    FROM turns QUALIFY NOT is_deleted
)"""

COMPANY_PREVIEW = "SELECT id, name FROM company_names ORDER BY id LIMIT 10"

COMPANY_CHANGE_SET = f"""
WITH {_LATEST_SNAPSHOT_CTE}
SELECT coalesce(o.id, n.id) AS id,
    CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    o.name AS old_name, n.name AS new_name
FROM company_names o FULL JOIN supplied n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.name IS DISTINCT FROM n.name
"""

COMPANY_EXTRACT_MERGE = f"""
WITH {_LATEST_SNAPSHOT_CTE}
SELECT *, name IS NOT NULL AND embedding IS NULL AS needs_embedding
FROM (
    SELECT n.id, n.name,
        CASE WHEN o.id IS NULL THEN 'inserted' WHEN o.name IS DISTINCT FROM n.name THEN 'updated'
             ELSE 'unchanged' END AS action,
        CASE action WHEN 'unchanged' THEN o.embedding END AS embedding
    FROM supplied n LEFT JOIN company_names o ON o.id = n.id
)
"""

COMPANY_LOG_COMPACTION = f"""
WITH {LATEST_CHANGES_CTES}
SELECT d.id, commit_version, is_deleted, d.name, change_count,
    CASE WHEN c.id IS NULL AND NOT is_deleted THEN 'insert'
         WHEN c.id IS NOT NULL AND is_deleted THEN 'delete'
         WHEN c.id IS NOT NULL AND c.name IS DISTINCT FROM d.name THEN 'update'
         ELSE 'none' END AS net_effect
FROM deciding d LEFT JOIN company_names c ON c.id = d.id
"""

COMPANY_NAME_HISTORY = f"WITH {NAME_HISTORY_CTES} SELECT * FROM history"

FORMER_NAME_LOOKUP = f"""
WITH {NAME_HISTORY_CTES},
forms AS (SELECT *, {normalize_name_sql("name")} AS form FROM history)
SELECT request_id, past.id AS company_id, past.name AS former_name, past.valid_to AS ended_version,
    present.name AS current_name
FROM (SELECT request_id, {normalize_name_sql("master_entity")} AS form FROM {REQUESTS_SUBQUERY}) r
JOIN forms past ON past.form = r.form AND past.valid_to IS NOT NULL
JOIN forms present ON present.id = past.id AND present.valid_to IS NULL
WHERE present.form IS DISTINCT FROM r.form
QUALIFY row_number() OVER (PARTITION BY request_id, past.id ORDER BY past.valid_to DESC) = 1
"""
