"""DuckDB SQL equivalents of the inspection queries."""

from touchline.feeds import ARRIVAL_COLUMNS, METADATA_COLUMNS
from touchline.plans.loading.sql import DIMENSION_CTES
from touchline.plans.sql import (
    DELIVERY_CTES,
    DISPLAY_NAME,
    FEED_CTES,
    WAREHOUSE_CTES,
    sql_literal_list,
    number,
    round_sql,
    clean_id_sql,
)

CLEANED_IDS = f"WITH {FEED_CTES} SELECT line_id, event_id, league_id, season_id, team_id FROM team_rows"

CELL_READINGS = f"WITH {FEED_CTES} SELECT cell, count(*) AS cells, value FROM player_cells GROUP BY ALL"

_METRIC_COLUMNS = f"COLUMNS(lambda c: c NOT IN ({sql_literal_list(ARRIVAL_COLUMNS + METADATA_COLUMNS)}))"

PARSED_TEAM_METRICS = f"""
SELECT line_id, {clean_id_sql("event_id")} AS event_id, {clean_id_sql("team_id")} AS team_id,
       {number("COLUMNS(* EXCLUDE (line_id, event_id, team_id))")}
FROM (SELECT line_id, event_id, team_id, {_METRIC_COLUMNS} FROM team_feed)
"""

DELIVERED_METRIC_NAMES = f"""
WITH {DELIVERY_CTES}
SELECT slug, count(*) AS file_count, {DISPLAY_NAME} AS display_name FROM file_slugs GROUP BY slug
"""

KEYED_PLAYER_ROWS = f"""
WITH {FEED_CTES}
SELECT line_id, event_id, player_id, team_id FROM player_rows
WHERE event_id IS NOT NULL AND player_id IS NOT NULL
"""

FIRST_PLAYER_ROWS = f"""
{KEYED_PLAYER_ROWS}
QUALIFY row_number() OVER (PARTITION BY event_id, player_id ORDER BY line_id) = 1
"""

RESENT_PLAYER_ROWS = f"""
SELECT event_id, line_id, player_id, team_id
FROM ({KEYED_PLAYER_ROWS}) SEMI JOIN wh_match USING (event_id)
"""

SEASON_FILINGS = (
    f"WITH {FEED_CTES} SELECT DISTINCT season_id, season_name, league_id FROM team_rows"
)

TEAM_MENTIONS = f"WITH {DIMENSION_CTES} SELECT * FROM mentions"

MATCH_SIDES = f"""
WITH {DIMENSION_CTES}
SELECT event_id, home_team_id, away_team_id, (home_team_id <> away_team_id) IS TRUE AS proper
FROM matches
"""

MATCHES_PER_SEASON = f"""
WITH {DIMENSION_CTES} SELECT season_id, count(*) AS match_count FROM matches GROUP BY season_id
"""

TEAM_NUMBERS = f"WITH {FEED_CTES} SELECT * FROM team_numbers"

PLAYER_NUMBERS = f"WITH {FEED_CTES} SELECT * FROM player_numbers"

CATALOGUED_TEAM_FACTS = f"""
WITH {FEED_CTES}
SELECT event_id, team_id, statistic_id, slug, value FROM team_firsts JOIN wh_metric USING (slug)
"""

NUMBERED_TEAM_FACTS = f"""
SELECT (SELECT coalesce(max(stat_record_id), 0) FROM wh_team_stat)
       + row_number() OVER (ORDER BY event_id, team_id, statistic_id) AS stat_record_id,
       event_id, team_id, statistic_id, value
FROM ({CATALOGUED_TEAM_FACTS})
"""

REGISTER_PLAYERS = f"""
WITH {DIMENSION_CTES}
SELECT * FROM wh_player UNION ALL SELECT * FROM players ANTI JOIN wh_player USING (player_id)
"""

STORED_MATCH_SEASONS = "SELECT event_id, season_id FROM wh_match"

FIXTURE_LIST = (
    "SELECT event_id, home_team_id AS home, away_team_id AS away FROM wh_match"
)

GOAL_INVOLVEMENTS = f"""
WITH {WAREHOUSE_CTES}
SELECT * EXCLUDE (display_name) FROM player_stat WHERE slug IN ('score', 'assists') AND value > 0
"""

NAMED_PLAYER_FACTS = f"""
WITH {WAREHOUSE_CTES}
SELECT stat_record_id, season_id, event_id, wh_player.name AS player, wh_team.name AS team, value
FROM player_stat JOIN wh_match USING (event_id) JOIN wh_player USING (player_id)
JOIN wh_team USING (team_id) WHERE slug = 'score' AND season_id IS NOT NULL
"""

FACTS_PER_MATCH = (
    "SELECT event_id, count(*) AS facts FROM wh_player_stat GROUP BY event_id"
)

TEAM_TOTALS = f"WITH {WAREHOUSE_CTES} SELECT team_id, sum(value) AS total, slug FROM team_stat GROUP BY ALL"

PLAYER_MEANS = f"""
WITH {WAREHOUSE_CTES} SELECT player_id, avg(value) AS mean, slug FROM player_stat GROUP BY ALL
"""

OVERALL_MEAN = f"""
WITH {WAREHOUSE_CTES} SELECT count(*) AS facts, avg(value) AS mean FROM team_stat WHERE slug = 'score'
"""

SEASON_MEANS = f"""
WITH {WAREHOUSE_CTES}
SELECT season_id, {round_sql("avg(value)")} AS mean, slug
FROM team_stat JOIN wh_match USING (event_id) WHERE season_id IS NOT NULL GROUP BY season_id, slug
"""


def _side_means_sql(group_key: str) -> str:
    return f"""
    WITH {WAREHOUSE_CTES}
    SELECT {group_key}, avg(value) FILTER (WHERE team_id = home_team_id) AS home_avg,
           avg(value) FILTER (WHERE team_id = away_team_id) AS away_avg
    FROM team_stat JOIN wh_match USING (event_id) WHERE slug = 'score' GROUP BY {group_key}
    """


TEAM_SIDE_MEANS = _side_means_sql("team_id")
SEASON_SIDE_MEANS = _side_means_sql("season_id")

REGULAR_PLAYERS = f"""
WITH {WAREHOUSE_CTES}
SELECT player_id, count(*) AS appearances FROM player_stat
WHERE slug = 'minutes_played' AND value > 0 AND player_id IS NOT NULL
GROUP BY player_id HAVING count(*) > 5
"""

PLAYERS_ABOVE_AVERAGE = f"""
WITH {WAREHOUSE_CTES}, goals AS (
    SELECT *, avg(value) OVER () AS overall FROM player_stat WHERE slug = 'score'
)
SELECT player_id, avg(value) AS mean, overall FROM goals WHERE player_id IS NOT NULL
GROUP BY ALL HAVING avg(value) > overall
"""

TEAM_GAPS_TO_MEAN = f"""
WITH {WAREHOUSE_CTES}, compared AS (
    SELECT *, avg(value) OVER (PARTITION BY slug) AS overall FROM team_stat WHERE isfinite(value)
)
SELECT team_id, slug, {round_sql("avg(value) - overall")} AS difference
FROM compared GROUP BY team_id, slug, overall
"""

PLAYER_RANKING = f"""
WITH {WAREHOUSE_CTES}
SELECT player_id, sum(value) AS total, rank() OVER (ORDER BY sum(value) DESC) AS ranking
FROM player_stat WHERE slug = 'score' AND player_id IS NOT NULL GROUP BY player_id
"""

RESULTS_BY_MARGIN = f"""
WITH {WAREHOUSE_CTES}
SELECT * EXCLUDE (status) FROM results ORDER BY home_goals - away_goals DESC, event_id
"""

BEST_PERFORMANCES = f"""
WITH {WAREHOUSE_CTES}
SELECT * EXCLUDE (display_name) FROM player_stat WHERE slug = 'passes_total'
ORDER BY value DESC, stat_record_id LIMIT 10
"""
