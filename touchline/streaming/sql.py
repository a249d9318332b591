"""DuckDB batch queries that reproduce the final output tables of the streaming jobs."""

from touchline.plans.loading.sql import INITIAL_LOAD_CTES
from touchline.plans.sql import DELIVERY_CTES, FEED_CTES

STREAM_LOAD_WAREHOUSE = f"""
WITH {INITIAL_LOAD_CTES}, waiting AS (
    SELECT * FROM player_rows ANTI JOIN matches USING (event_id)
    WHERE event_id IS NOT NULL AND player_id IS NOT NULL
)
SELECT table_name, added AS row_count, total AS value_total,
       if(table_name = 'wh_player_stat', (SELECT count(*) FROM waiting), 0) AS waiting_rows
FROM additions
"""

STREAM_TEAM_FACTS = (
    f"WITH {FEED_CTES} SELECT event_id, team_id, slug, value, line_id FROM team_firsts"
)

STREAM_PLAYER_TOTALS = f"""
WITH {FEED_CTES}
SELECT player_id, team_id, name AS player, sum(if(slug = 'score', value, 0)) AS goals,
       sum(if(slug = 'assists', value, 0)) AS assists
FROM player_firsts LEFT JOIN wh_player USING (player_id)
WHERE slug IN ('score', 'assists') AND team_id IS NOT NULL GROUP BY ALL
"""

STREAM_MATCH_RESULTS = f"""
WITH {FEED_CTES}, sides AS (
    SELECT * FROM team_rows WHERE team_id IS NOT NULL AND isfinite(score)
    QUALIFY row_number() OVER (PARTITION BY event_id, team_qualifier ORDER BY line_id) = 1
)
SELECT event_id, h.team_id AS home_team_id, a.team_id AS away_team_id, h.score AS home_goals,
       a.score AS away_goals,
       CASE WHEN h.score > a.score THEN 'home' WHEN h.score < a.score THEN 'away' ELSE 'draw' END
       AS outcome
FROM sides h JOIN sides a USING (event_id)
WHERE h.team_qualifier = 'home' AND a.team_qualifier = 'away'
"""

STREAM_FEED_HEALTH = f"""
WITH {FEED_CTES}, arrivals AS (
    SELECT *, max(sent_at) OVER (
        PARTITION BY feed ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest
    FROM (
        SELECT 'team' AS feed, line_id, sent_at, event_id, team_id AS subject FROM team_rows
        UNION ALL SELECT 'player', line_id, sent_at, event_id, player_id FROM player_rows
    )
)
SELECT feed, CAST(sent_at AS DATE) AS sent_day, count(*) AS row_count,
       count(*) FILTER (WHERE event_id IS NULL OR subject IS NULL) AS keyless_rows,
       count(*) FILTER (WHERE sent_at < newest - INTERVAL 24 HOURS) AS late_rows
FROM arrivals GROUP BY ALL
"""

STREAM_METRIC_DISCOVERY = f"""
WITH {DELIVERY_CTES}
SELECT slug, (SELECT coalesce(max(statistic_id), 0) FROM wh_metric)
       + row_number() OVER (ORDER BY min(file_id), slug) AS statistic_id,
       min(file_id) AS first_file_id, count(*) AS file_count
FROM file_slugs ANTI JOIN wh_metric USING (slug) GROUP BY slug
"""
