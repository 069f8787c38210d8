"""DuckDB SQL equivalents of the exact news queries."""

from exposurelink.plans.shared_sql import PHRASE_SCORED_NEWS_CTES, words
from exposurelink.vocabulary import ASSET_CLASSES, ASSETS

HEADLINE_PREVIEW = "SELECT DISTINCT * FROM news_headlines ORDER BY headline_id LIMIT 10"

RISK_ANALYSIS_PUBLISH = f"""
WITH {PHRASE_SCORED_NEWS_CTES}
SELECT headline_id, headline, is_relevant, exposure_asset, risk_priority, now() AS analysis_timestamp
FROM news
"""

RISK_ANALYSIS_INCREMENTAL = f"""
WITH {PHRASE_SCORED_NEWS_CTES}
SELECT headline_id, date_trunc('month', received_at)::DATE AS run_month,
    CASE WHEN headline IS NOT NULL THEN min(run_month) OVER (PARTITION BY headline) END AS scored_month,
    is_relevant, exposure_asset, risk_priority
FROM news
"""

DISTINCT_HEADLINE_SCORES = f"""
WITH {PHRASE_SCORED_NEWS_CTES}
SELECT headline, count(*) AS headline_count, min(headline_id) AS first_headline_id,
    is_relevant, exposure_asset
FROM news WHERE headline IS NOT NULL GROUP BY ALL
"""

HEADLINE_ASSET_MENTIONS = f"""
WITH {PHRASE_SCORED_NEWS_CTES}
SELECT headline_id, asset, phrases, score, rank FROM news JOIN mentions USING (headline)
"""

PHRASE_HIT_REPORT = f"""
WITH {PHRASE_SCORED_NEWS_CTES},
fired AS (
    SELECT phrase, asset, headline_id, relevant,
        count(DISTINCT phrase) OVER (PARTITION BY headline_id) AS sequences
    FROM news JOIN hits USING (headline)
)
SELECT phrase, asset, weight, count(headline_id) AS hit_count,
    count(*) FILTER (sequences = 1) AS sole_hit_count,
    count(*) FILTER (relevant = 1) AS relevant_count,
    count(*) FILTER (relevant = 0) AS irrelevant_count
FROM rules LEFT JOIN fired USING (phrase, asset) GROUP BY ALL
"""

PHRASE_SUGGESTIONS = f"""
WITH {PHRASE_SCORED_NEWS_CTES},
labelled AS (
    SELECT DISTINCT headline, string_split({words("headline")}, ' ') AS t, exposure_asset,
        CASE relevant WHEN 1 THEN asset_label ELSE 'N/A' END AS asset
    FROM news WHERE relevant = 0 OR relevant = 1 AND asset_label IN {ASSET_CLASSES}
),
wordings AS (
    SELECT DISTINCT headline, asset, exposure_asset, array_to_string(t[place:place + more], ' ') AS phrase
    FROM (SELECT *, generate_subscripts(t, 1) AS place FROM labelled), range(4) AS v(more)
),
tallies AS (
    SELECT asset, phrase, count(*) FILTER (asset <> exposure_asset) AS missed_count, count(*) AS text_count,
        count(*) / sum(count(*)) OVER (PARTITION BY phrase) AS "precision"
    FROM wordings WHERE phrase <> '' GROUP BY asset, phrase
),
first_catches AS (
    SELECT asset, phrase, missed_count, text_count, "precision"
    FROM tallies ANTI JOIN rules USING (phrase, asset) JOIN wordings USING (asset, phrase)
    WHERE asset IN {ASSETS} AND "precision" >= 0.85::DOUBLE AND asset <> exposure_asset
    QUALIFY row_number() OVER (PARTITION BY headline, asset ORDER BY -missed_count, -length(phrase), phrase) = 1
)
SELECT asset, (row_number() OVER (PARTITION BY asset ORDER BY -missed_count, -length(phrase), phrase))::INT AS rank,
    phrase, missed_count, new_count, text_count, "precision"
FROM (SELECT *, count(*) AS new_count FROM first_catches GROUP BY ALL)
QUALIFY rank <= 10
"""

ASSET_CONFUSION_MATRIX = f"""
WITH {PHRASE_SCORED_NEWS_CTES}
SELECT asset_label, exposure_asset AS predicted, count(*) AS headline_count,
    count(*) / sum(count(*)) OVER (PARTITION BY asset_label) AS share_of_label,
    count(*) / sum(count(*)) OVER (PARTITION BY exposure_asset) AS share_of_predicted
FROM news WHERE asset_label IS NOT NULL GROUP BY asset_label, exposure_asset
"""
