"""DuckDB reference SQL for the analytics queries with exact results."""

from touchline.plans.sql import FEED_CTES, WAREHOUSE_CTES, round_sql

_SIDES_CTE = """sides AS (
    SELECT season_id, home_team_id AS team_id, away_team_id AS opponent,
           home_goals AS scored, away_goals AS conceded FROM results
    UNION ALL SELECT season_id, away_team_id, home_team_id, away_goals, home_goals FROM results
)"""

SEASON_STANDINGS = f"""
WITH {WAREHOUSE_CTES}, {_SIDES_CTE}, records AS (
    SELECT season_id, team_id, count(*) AS played,
           count(*) FILTER (WHERE scored > conceded) AS won,
           count(*) FILTER (WHERE scored = conceded) AS drawn,
           count(*) FILTER (WHERE scored < conceded) AS lost,
           sum(scored) AS goals_for, sum(conceded) AS goals_against, 3 * won + drawn AS points
    FROM sides WHERE season_id IS NOT NULL GROUP BY season_id, team_id
)
SELECT *, rank() OVER (
    PARTITION BY season_id ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
) AS place FROM records
"""

HEAD_TO_HEAD = f"""
WITH {WAREHOUSE_CTES}, {_SIDES_CTE}
SELECT team_id AS team_a, opponent AS team_b, count(*) AS meetings,
       count(*) FILTER (WHERE scored > conceded) AS wins_a,
       count(*) FILTER (WHERE scored = conceded) AS draws,
       count(*) FILTER (WHERE scored < conceded) AS wins_b,
       sum(scored) AS goals_a, sum(conceded) AS goals_b
FROM sides WHERE team_id < opponent GROUP BY ALL
"""

LEAGUE_SEASON_ROLLUP = f"""
WITH {WAREHOUSE_CTES}
SELECT CASE grouping(country, league_id, season_id)
           WHEN 0 THEN 'season' WHEN 1 THEN 'league' WHEN 3 THEN 'country' ELSE 'all' END AS level,
       country, league_id, season_id, count(*) AS match_count,
       count(*) FILTER (WHERE home_goals > away_goals) AS home_wins,
       count(*) FILTER (WHERE home_goals = away_goals) AS draws,
       count(*) FILTER (WHERE home_goals < away_goals) AS away_wins,
       avg(home_goals + away_goals) AS goals_per_match,
       CAST(list_unique(list(home_team_id) || list(away_team_id)) AS BIGINT) AS teams
FROM results JOIN wh_season USING (season_id) JOIN wh_league USING (league_id)
GROUP BY ROLLUP (country, league_id, season_id) HAVING count(*) > 0
"""

TEAM_RANKINGS_ALL_METRICS = f"""
WITH {WAREHOUSE_CTES}, taken AS (
    SELECT season_id, slug, team_id, value,
           avg(value) OVER (PARTITION BY season_id, slug) AS season_avg
    FROM team_stat JOIN wh_match USING (event_id)
    WHERE isfinite(value) AND team_id IS NOT NULL AND season_id IS NOT NULL
), means AS (
    SELECT season_id, slug, team_id, count(*) AS facts, {round_sql("avg(value)", 6)} AS avg_value,
           any_value(season_avg) AS season_avg
    FROM taken GROUP BY season_id, slug, team_id
)
SELECT *, rank() OVER (PARTITION BY season_id, slug ORDER BY avg_value DESC) AS ranking FROM means
"""

TEAM_FOR_AND_AGAINST = f"""
WITH {WAREHOUSE_CTES}
SELECT own.team_id, slug, count(*) AS match_count, avg(own.value) AS avg_for,
       avg(other.value) AS avg_against,
       count(*) FILTER (WHERE own.value > other.value) AS matches_ahead
FROM team_values own JOIN team_values other USING (event_id, slug) JOIN wh_match USING (event_id)
WHERE own.team_id <> other.team_id AND own.team_id IN (home_team_id, away_team_id)
  AND other.team_id IN (home_team_id, away_team_id)
GROUP BY ALL
"""

HOME_ADVANTAGE_BY_LEAGUE = f"""
WITH {WAREHOUSE_CTES}
SELECT league_id, slug, wh_league.name AS league,
       count(*) FILTER (WHERE team_id = home_team_id) AS home_facts,
       count(*) FILTER (WHERE team_id = away_team_id) AS away_facts,
       avg(value) FILTER (WHERE team_id = home_team_id) AS home_avg,
       avg(value) FILTER (WHERE team_id = away_team_id) AS away_avg
FROM team_stat JOIN wh_match USING (event_id) JOIN wh_season USING (season_id)
JOIN wh_league USING (league_id)
WHERE isfinite(value) AND team_id IN (home_team_id, away_team_id) GROUP BY ALL
"""

TEAM_YEAR_OVER_YEAR = f"""
WITH {WAREHOUSE_CTES}, years AS (
    SELECT team_id, slug, TRY_CAST(left(name, 4) AS INTEGER) AS season_year, count(*) AS facts,
           avg(value) AS avg_value
    FROM team_stat JOIN wh_match USING (event_id) JOIN wh_season USING (season_id)
    WHERE isfinite(value) AND team_id IS NOT NULL AND regexp_matches(name, '^[0-9]{{4}}')
    GROUP BY ALL
)
SELECT *, lag(season_year) OVER history AS previous_year,
       lag(avg_value) OVER history AS previous_avg
FROM years WINDOW history AS (PARTITION BY team_id, slug ORDER BY season_year)
"""

METRIC_CORRELATIONS = f"""
WITH {WAREHOUSE_CTES}
SELECT a.slug AS slug_a, b.slug AS slug_b, count(*) AS observations,
       CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM team_values a JOIN team_values b USING (event_id, team_id)
WHERE a.slug < b.slug GROUP BY a.slug, b.slug
"""

SEASON_PLAYER_LEADERBOARDS = f"""
WITH {WAREHOUSE_CTES}, totals AS (
    SELECT season_id, slug, player_id, name AS player, round(sum(value), 6) AS total
    FROM player_stat JOIN wh_player USING (player_id) JOIN wh_match USING (event_id)
    WHERE isfinite(value) AND season_id IS NOT NULL GROUP BY ALL
)
SELECT season_id, slug, CAST(
    row_number() OVER (PARTITION BY season_id, slug ORDER BY total DESC, player_id) AS INTEGER
) AS place, player_id, player, total FROM totals QUALIFY place <= 10
"""

PLAYER_PER_90_PERCENTILES = f"""
WITH {WAREHOUSE_CTES}, rates AS (
    SELECT season_id, f.slug, player_id, sum(m.value) AS minutes_played, sum(f.value) AS total,
           90 * sum(f.value) / sum(m.value) AS per_90
    FROM player_values f JOIN player_values m USING (event_id, player_id)
    JOIN wh_match USING (event_id)
    WHERE m.slug = 'minutes_played' AND m.value > 0 AND season_id IS NOT NULL
      AND f.slug IN ('score', 'assists', 'shots_total', 'chances_created', 'tackles')
    GROUP BY ALL HAVING sum(m.value) >= 450
)
SELECT *, cume_dist() OVER (PARTITION BY season_id, slug ORDER BY per_90) AS percentile FROM rates
"""

TEAM_FORM = f"""
WITH {FEED_CTES}, kept AS (
    SELECT * FROM team_rows
    WHERE event_id IS NOT NULL AND team_id IS NOT NULL AND sent_at IS NOT NULL AND isfinite(score)
    QUALIFY row_number() OVER (PARTITION BY event_id, team_id ORDER BY line_id) = 1
), numbered AS (
    SELECT team_id, event_id,
           row_number() OVER (PARTITION BY team_id ORDER BY sent_at, event_id) AS match_no,
           score AS goals
    FROM kept
)
SELECT *, avg(goals) OVER (history ROWS 4 PRECEDING) AS form_avg,
       match_no - max(if(goals > 0, 0, match_no)) OVER history AS scoring_streak
FROM numbered WINDOW history AS (PARTITION BY team_id ORDER BY match_no)
"""

PLAYER_TEAM_SPELLS = f"""
WITH {FEED_CTES}, kept AS (
    SELECT * FROM player_rows
    WHERE event_id IS NOT NULL AND player_id IS NOT NULL AND team_id IS NOT NULL
      AND sent_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, player_id ORDER BY line_id) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY sent_at, event_id) AS overall,
           row_number() OVER (PARTITION BY player_id, team_id ORDER BY sent_at, event_id) AS in_team
    FROM kept
)
SELECT player_id, row_number() OVER career AS spell_no, team_id,
       lag(team_id) OVER career AS previous_team_id, count(*) AS match_count,
       CAST(min(sent_at) AS DATE) AS first_day, CAST(max(sent_at) AS DATE) AS last_day
FROM numbered GROUP BY player_id, team_id, overall - in_team
WINDOW career AS (PARTITION BY player_id ORDER BY min(overall))
"""

TEAM_POOLS = """
WITH RECURSIVE links AS (
    SELECT home_team_id AS team_id, away_team_id AS other FROM wh_match
    UNION SELECT away_team_id, home_team_id FROM wh_match
), reachable AS (
    SELECT team_id, team_id AS via FROM links WHERE team_id IS NOT NULL
    UNION
    SELECT r.team_id, l.other FROM reachable r JOIN links l ON l.team_id = r.via
)
SELECT team_id, min(via) AS pool_id, count(via) AS pool_size FROM reachable GROUP BY team_id
"""

TEAMMATE_DISTANCE = """
WITH RECURSIVE line_ups AS (
    SELECT DISTINCT player_id, event_id, team_id FROM wh_player_stat WHERE player_id IS NOT NULL
), teammates AS (
    SELECT DISTINCT a.player_id, b.player_id AS other
    FROM line_ups a JOIN line_ups b USING (event_id, team_id)
), reached (player_id, distance) USING KEY (player_id) AS (
    SELECT DISTINCT player_id, 0 FROM line_ups WHERE player_id = 'fx:player:7'
    UNION ALL
    SELECT DISTINCT other, distance + 1 FROM reached JOIN teammates USING (player_id)
    WHERE other NOT IN (SELECT player_id FROM recurring.reached)
)
SELECT DISTINCT player_id, distance FROM line_ups LEFT JOIN reached USING (player_id)
"""

TEAMMATE_PARTNERSHIPS = f"""
WITH {WAREHOUSE_CTES}, played AS (
    SELECT event_id, player_id, m.team_id, coalesce(g.value, 0) AS goals
    FROM player_values m
    LEFT JOIN (SELECT * FROM player_values WHERE slug = 'score') g USING (event_id, player_id)
    WHERE m.slug = 'minutes_played' AND m.value > 0
)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS matches_together,
       sum(a.goals + b.goals) AS goals_together
FROM played a JOIN played b USING (event_id, team_id) WHERE a.player_id < b.player_id
GROUP BY ALL HAVING count(*) >= 10
"""
