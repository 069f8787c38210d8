"""DuckDB SQL batch equivalents of the streaming queries' final outputs."""

from exposurelink.plans.exposures_sql import NEWS_AND_HOLDINGS_CTES
from exposurelink.plans.register_sql import LATEST_CHANGES_CTES
from exposurelink.plans.replies_sql import VALIDATED_REPLIES_CTES
from exposurelink.plans.search_sql import usable_vectors
from exposurelink.plans.shared_sql import (
    PHRASE_SCORED_NEWS_CTES,
    REQUESTS_SUBQUERY,
    grams,
    normalize_name_sql,
    percent,
    build_resolution_ctes,
)

STREAM_RISK_ANALYSIS = f"""
WITH {PHRASE_SCORED_NEWS_CTES}
SELECT headline_id, headline, received_at, is_relevant, exposure_asset, risk_priority FROM news
"""

STREAM_MEMBER_ALERTS = f"""
WITH {NEWS_AND_HOLDINGS_CTES}
SELECT DISTINCT headline, lei, member_name, exposure_asset, held AS exposure_value
FROM stories JOIN holdings ON asset_class = exposure_asset
"""

STREAM_PRIORITY_SHARES = f"""
WITH {PHRASE_SCORED_NEWS_CTES}
SELECT risk_priority, exposure_asset, count(*) AS headline_count,
    {percent("count(*)", "sum(count(*)) OVER ()")} AS percentage,
    first(headline_id ORDER BY received_at DESC, headline_id DESC) AS latest_headline_id
FROM news GROUP BY risk_priority, exposure_asset
"""

STREAM_ASSET_HOURLY_COUNTS = f"""
WITH {PHRASE_SCORED_NEWS_CTES}
SELECT exposure_asset, date_trunc('hour', coalesce(published_at, received_at)) AS hour_start,
    count(*) AS headline_count, max(received_at) AS last_received_at
FROM stories GROUP BY ALL
"""

STREAM_REPLY_UPSERT = f"""
WITH {VALIDATED_REPLIES_CTES}
SELECT endpoint, headline, reply_id, replied_at, is_relevant, exposure_asset FROM sound WHERE age = 1
"""

NAME_INDEX_SYNC = f"""
WITH {LATEST_CHANGES_CTES},
final_names AS (
    SELECT id, name, commit_version FROM deciding WHERE NOT is_deleted
    UNION ALL
    SELECT id, name, 0 FROM company_names WHERE id NOT IN (SELECT id FROM deciding)
)
SELECT id, name, norm_name, {grams("norm_name")} AS grams, commit_version
FROM (SELECT *, {normalize_name_sql("name")} AS norm_name FROM final_names)
"""

# Entries of the synced vector index, excluding their learned cell assignments.
SYNCED_VECTORS = f"""
WITH {LATEST_CHANGES_CTES},
final_vectors AS (
    SELECT id, name, commit_version, embedding
    FROM deciding JOIN company_change_vectors USING (change_id) WHERE NOT is_deleted
    UNION ALL
    SELECT id, name, 0, embedding FROM company_names WHERE id NOT IN (SELECT id FROM deciding)
)
SELECT * EXCLUDE (v) FROM {usable_vectors("final_vectors")}
"""

STREAM_ENTITY_RESOLUTION = f"""
WITH {build_resolution_ctes(REQUESTS_SUBQUERY)}
SELECT * EXCLUDE (candidates) FROM resolved
"""
