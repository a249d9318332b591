"""DuckDB SQL reference implementations of the reports."""

from touchline.plans.reports.views import LEAGUE_OVERVIEW
from touchline.plans.sql import WAREHOUSE_CTES, round_sql

_SIDE_MEANS = f"""
    {round_sql("avg(value) FILTER (WHERE team_id = home_team_id)")} AS home_avg,
    {round_sql("avg(value) FILTER (WHERE team_id = away_team_id)")} AS away_avg
"""

LIST_METRICS = """
SELECT statistic_id, slug, display_name,
       CASE WHEN of_teams AND of_players THEN 'both' WHEN of_teams THEN 'team'
            WHEN of_players THEN 'player' ELSE 'none' END AS applies_to
FROM (
    SELECT *, statistic_id IN (SELECT statistic_id FROM wh_team_stat) AS of_teams,
           statistic_id IN (SELECT statistic_id FROM wh_player_stat) AS of_players
    FROM wh_metric
)
"""

TOP_TEAMS = f"""
WITH {WAREHOUSE_CTES}
SELECT name AS team, sum(value) AS total FROM team_stat JOIN wh_team USING (team_id)
WHERE slug = 'score' GROUP BY ALL ORDER BY total DESC, team NULLS LAST LIMIT 10
"""


def _top_players_sql(slug: str) -> str:
    return f"""
    WITH {WAREHOUSE_CTES}
    SELECT wh_player.name AS player, wh_team.name AS team, sum(value) AS total
    FROM player_stat JOIN wh_player USING (player_id) JOIN wh_team USING (team_id)
    WHERE slug = '{slug}' GROUP BY ALL
    ORDER BY total DESC, player NULLS LAST, team NULLS LAST LIMIT 10
    """


TOP_SCORERS = _top_players_sql("score")
TOP_ASSISTS = _top_players_sql("assists")

TEAM_HOME_AWAY = f"""
WITH {WAREHOUSE_CTES}
SELECT name AS team, {_SIDE_MEANS}
FROM team_stat JOIN wh_match USING (event_id) JOIN wh_team USING (team_id)
WHERE slug = 'ball_possession' GROUP BY name HAVING count(*) > 5
ORDER BY home_avg DESC NULLS LAST, team NULLS LAST
"""

HOME_ADVANTAGE = f"""
WITH {WAREHOUSE_CTES}
SELECT display_name AS metric, {_SIDE_MEANS} FROM team_stat JOIN wh_match USING (event_id)
WHERE slug IN ('shots_total', 'ball_possession') GROUP BY metric ORDER BY metric
"""

PLAYER_SUMMARY = f"""
WITH {WAREHOUSE_CTES}
SELECT display_name AS metric, sum(value) AS total, count(*) AS matches_with_data
FROM player_stat WHERE player_id = 'fx:player:7' GROUP BY metric ORDER BY total DESC, metric
"""

TEAM_RANKING = f"""
WITH {WAREHOUSE_CTES}, means AS (
    SELECT team_id, name AS team, avg(value) AS mean FROM team_stat JOIN wh_team USING (team_id)
    WHERE slug = 'chances_created' GROUP BY ALL
)
SELECT team_id, team, {round_sql("mean")} AS avg_value,
       1 + (SELECT count(*) FROM means better WHERE better.mean > means.mean) AS ranking
FROM means ORDER BY ranking, team_id
"""

TEAMS_ABOVE_AVERAGE = f"""
WITH {WAREHOUSE_CTES}, goals AS (
    SELECT team_id, value, avg(value) OVER () AS overall FROM team_stat WHERE slug = 'score'
)
SELECT name AS team, {round_sql("avg(value)")} AS team_avg, {round_sql("overall")} AS global_avg,
       {round_sql("avg(value) - overall")} AS difference
FROM goals JOIN wh_team USING (team_id) GROUP BY name, overall HAVING avg(value) > overall
ORDER BY difference DESC, team NULLS LAST
"""

FACT_COUNTS = """
SELECT 'wh_team_stat' AS table_name, count(*) AS row_count FROM wh_team_stat
UNION ALL SELECT 'wh_player_stat', count(*) FROM wh_player_stat
"""

RUN_ALL_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({statement})"
    for name, statement in {
        "list_metrics": LIST_METRICS,
        "top_teams": TOP_TEAMS,
        "team_home_away": TEAM_HOME_AWAY,
        "top_scorers": TOP_SCORERS,
        "top_assists": TOP_ASSISTS,
        "home_advantage": HOME_ADVANTAGE,
        "player_summary": PLAYER_SUMMARY,
        "team_ranking": TEAM_RANKING,
        "teams_above_average": TEAMS_ABOVE_AVERAGE,
    }.items()
)

# The example query is standard SQL, so both engines run the same statement.
ADHOC_SQL = LEAGUE_OVERVIEW
