"""DuckDB SQL equivalents of the loading queries."""

from touchline.plans.sql import (
    DELIVERY_CTES,
    DISPLAY_NAME,
    FEED_CTES,
    finite_sum_sql,
    number,
    clean_id_sql,
)
from touchline.schema import PARENT_TABLES, TABLES

# CTEs that derive each dimension table from the team and player feeds.
DIMENSION_CTES = f"""{FEED_CTES}, leagues AS (
    SELECT DISTINCT league_id, 'LaLiga' AS name, 'Spain' AS country
    FROM team_rows WHERE league_id IS NOT NULL
), seasons AS (
    SELECT season_id, season_name AS name, league_id FROM team_rows
    WHERE season_id IS NOT NULL AND league_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season_id ORDER BY line_id) = 1
), mentions AS (
    SELECT 1 AS feed_no, line_id, team_id, team_name AS name
    FROM team_rows WHERE team_id IS NOT NULL
    UNION ALL SELECT 2, line_id, team_id, team_name FROM player_rows WHERE team_id IS NOT NULL
), teams AS (
    SELECT team_id, name FROM mentions
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY feed_no, line_id) = 1
), players AS (
    SELECT player_id, player_name AS name FROM player_rows WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY line_id) = 1
), matches AS (
    SELECT event_id, coalesce(first(season_id ORDER BY line_id), 'N/A') AS season_id,
           'closed' AS status,
           first(team_id ORDER BY line_id) FILTER (WHERE team_qualifier = 'home') AS home_team_id,
           first(team_id ORDER BY line_id) FILTER (WHERE team_qualifier = 'away') AS away_team_id
    FROM team_rows WHERE event_id IS NOT NULL GROUP BY event_id
), metrics AS (
    SELECT row_number() OVER (ORDER BY slug) AS statistic_id, slug, {DISPLAY_NAME} AS display_name
    FROM slugs
)"""

CREATE_WAREHOUSE = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, name AS column_name, cid + 1 AS ordinal,
           replace(lower(type), 'varchar', 'string') AS data_type,
           (SELECT count(*) FROM {table.name} WHERE {table in PARENT_TABLES}) AS row_count
    FROM pragma_table_info('{table.name}')""" for table in TABLES)

DIM_LEAGUE = f"WITH {DIMENSION_CTES} SELECT * FROM leagues"
DIM_SEASON = f"WITH {DIMENSION_CTES} SELECT * FROM seasons"
DIM_TEAM = f"WITH {DIMENSION_CTES} SELECT * FROM teams"
DIM_PLAYER = f"WITH {DIMENSION_CTES} SELECT * FROM players"
DIM_MATCH = f"WITH {DIMENSION_CTES} SELECT * FROM matches"
BUILD_METRIC_CATALOG = f"WITH {DIMENSION_CTES} SELECT * FROM metrics"

TEAM_FACTS = f"""
WITH {DIMENSION_CTES}
SELECT event_id, team_id, statistic_id, slug, value FROM team_firsts JOIN metrics USING (slug)
"""

PLAYER_FACTS = f"""
WITH {DIMENSION_CTES}
SELECT event_id, player_id, team_id, statistic_id, slug, value
FROM player_firsts JOIN metrics USING (slug) SEMI JOIN matches USING (event_id)
"""

READ_WIDE_CSV = (
    f"WITH {DELIVERY_CTES} SELECT file_id, record_no, column_name, cell FROM file_cells"
)

EXTEND_METRIC_CATALOG = f"""
WITH {FEED_CTES}, {DELIVERY_CTES}
SELECT statistic_id, slug, display_name, false AS is_new FROM wh_metric
UNION ALL
SELECT (SELECT coalesce(max(statistic_id), 0) FROM wh_metric) + row_number() OVER (ORDER BY slug),
       slug, {DISPLAY_NAME}, true
FROM (SELECT slug FROM slugs UNION SELECT slug FROM file_slugs) ANTI JOIN wh_metric USING (slug)
"""

BACKFILL_PLAYER_FACTS = f"""
WITH {FEED_CTES}
SELECT (SELECT coalesce(max(stat_record_id), 0) FROM wh_player_stat)
       + row_number() OVER (ORDER BY team_id NULLS FIRST, player_id, event_id, statistic_id)
       AS stat_record_id, event_id, player_id, team_id, statistic_id, value
FROM player_firsts JOIN wh_metric USING (slug) SEMI JOIN wh_match USING (event_id)
ANTI JOIN wh_player_stat USING (event_id, player_id, statistic_id)
"""

LOAD_AND_RANK_TEAMS = f"""
WITH {DIMENSION_CTES}
SELECT CAST(row_number() OVER (ORDER BY sum(value) DESC, name NULLS LAST) AS INTEGER) AS place,
       name AS team, sum(value) AS total
FROM team_firsts JOIN teams USING (team_id) WHERE slug = 'score'
GROUP BY name ORDER BY place LIMIT 10
"""


def _load(into_warehouse: bool) -> str:
    """Build CTEs with each table's existing, new and invalid row counts and sum of new values."""
    return f"""{DIMENSION_CTES},
    old_league AS (SELECT * FROM wh_league WHERE {into_warehouse}),
    old_season AS (SELECT * FROM wh_season WHERE {into_warehouse}),
    old_team AS (SELECT * FROM wh_team WHERE {into_warehouse}),
    old_player AS (SELECT * FROM wh_player WHERE {into_warehouse}),
    old_match AS (SELECT * FROM wh_match WHERE {into_warehouse}),
    old_metric AS (SELECT * FROM wh_metric WHERE {into_warehouse}),
    old_team_stat AS (
        SELECT * FROM wh_team_stat LEFT JOIN wh_metric USING (statistic_id) WHERE {into_warehouse}
    ), old_player_stat AS (
        SELECT * FROM wh_player_stat LEFT JOIN wh_metric USING (statistic_id) WHERE {into_warehouse}
    ), new_matches AS (
        SELECT * FROM matches ANTI JOIN old_match USING (event_id)
    ), all_seasons AS (
        SELECT * FROM seasons
        UNION ALL
        SELECT DISTINCT 'N/A', 'N/A', NULL FROM new_matches ANTI JOIN seasons USING (season_id)
        WHERE season_id = 'N/A'
    ), additions AS (
        SELECT 'wh_league' AS table_name, (SELECT count(*) FROM old_league) AS stored,
               count(*) AS added, count(*) FILTER (WHERE length(league_id) > 50) AS faults,
               CAST(NULL AS DOUBLE) AS total
        FROM leagues ANTI JOIN old_league USING (league_id)
        UNION ALL
        SELECT 'wh_season', (SELECT count(*) FROM old_season), count(*), count(*) FILTER (
            WHERE name IS NULL OR greatest(length(season_id), length(name), length(league_id)) > 50
        ), NULL FROM all_seasons ANTI JOIN old_season USING (season_id)
        UNION ALL
        SELECT 'wh_team', (SELECT count(*) FROM old_team), count(*), count(*) FILTER (
            WHERE name IS NULL OR length(team_id) > 50 OR length(name) > 100
        ), NULL FROM teams ANTI JOIN old_team USING (team_id)
        UNION ALL
        SELECT 'wh_player', (SELECT count(*) FROM old_player), count(*), count(*) FILTER (
            WHERE name IS NULL OR length(player_id) > 50 OR length(name) > 150
        ), NULL FROM players ANTI JOIN old_player USING (player_id)
        UNION ALL
        SELECT 'wh_match', (SELECT count(*) FROM old_match), count(*), count(*) FILTER (
            WHERE greatest(
                length(event_id), length(season_id), length(home_team_id), length(away_team_id)
            ) > 50 OR season_id NOT IN (
                SELECT season_id FROM all_seasons UNION SELECT season_id FROM old_season
            )
        ), NULL FROM new_matches
        UNION ALL
        SELECT 'wh_metric', (SELECT count(*) FROM old_metric), count(*),
               count(*) FILTER (WHERE length(slug) > 100), NULL
        FROM slugs ANTI JOIN old_metric USING (slug)
        UNION ALL
        SELECT 'wh_team_stat', (SELECT count(*) FROM old_team_stat), count(*),
               count(*) FILTER (WHERE greatest(length(event_id), length(team_id)) > 50),
               {finite_sum_sql()}
        FROM team_firsts ANTI JOIN old_team_stat USING (event_id, team_id, slug)
        UNION ALL
        SELECT 'wh_player_stat', (SELECT count(*) FROM old_player_stat), count(*), count(*) FILTER (
            WHERE greatest(length(event_id), length(player_id), length(team_id)) > 50
        ), {finite_sum_sql()}
        FROM player_firsts ANTI JOIN old_player_stat USING (event_id, player_id, slug)
        WHERE event_id IN (SELECT event_id FROM matches UNION SELECT event_id FROM old_match)
    ), outcome AS (
        SELECT *, CASE WHEN sum(faults) OVER () = 0 THEN added ELSE 0 END AS written,
               CASE WHEN sum(faults) OVER () = 0 THEN total END AS written_total
        FROM additions
    )"""


INITIAL_LOAD_CTES = _load(into_warehouse=False)

LOAD_WAREHOUSE = f"""
WITH {INITIAL_LOAD_CTES}
SELECT table_name, added AS built_rows, faults AS violations, written AS stored_rows,
       written_total AS value_total
FROM outcome
"""

LOAD_INCREMENTAL = f"""
WITH {_load(into_warehouse=True)}
SELECT table_name, stored AS rows_before, written AS rows_added, stored + written AS rows_after,
       written_total AS added_total
FROM outcome
"""

LOAD_RESUME = f"""
WITH {INITIAL_LOAD_CTES}
SELECT table_name, if(table_name = 'wh_player_stat', 0, written) AS rows_at_stop,
       if(table_name = 'wh_player_stat', written, 0) AS added_on_restart,
       CAST(0 AS BIGINT) AS added_on_rerun, written AS final_rows
FROM outcome
"""


def _cell_sql(column_name: str) -> str:
    return f"any_value(cell) FILTER (WHERE column_name = '{column_name}')"


LOAD_CSV_DELIVERIES = f"""
WITH {DELIVERY_CTES}, records AS (
    SELECT file_id, feed, record_no,
           {clean_id_sql(_cell_sql("event_id"))} AS event_id, {clean_id_sql(_cell_sql("league_id"))} AS league_id,
           {clean_id_sql(_cell_sql("season_id"))} AS season_id, {_cell_sql("season_name")} AS season_name,
           {clean_id_sql(_cell_sql("team_id"))} AS team_id, {_cell_sql("team_name")} AS team_name,
           {clean_id_sql(_cell_sql("player_id"))} AS player_id, {_cell_sql("player_name")} AS player_name
    FROM file_cells GROUP BY file_id, feed, record_no
), accepted AS (
    SELECT * FROM records WHERE file_id NOT IN (
        SELECT file_id FROM records
        WHERE greatest(length(event_id), length(league_id), length(season_id), length(team_id),
                       length(player_id), length(season_name)) > 50
           OR length(team_name) > 100 OR length(player_name) > 150
           OR (season_id IS NOT NULL AND (season_name IS NULL OR league_id IS NULL))
           OR (team_id IS NOT NULL AND team_name IS NULL)
           OR (player_id IS NOT NULL AND player_name IS NULL)
    )
), numbers AS (
    SELECT 'wh_' || feed || '_stat' AS table_name, event_id, slug, file_id, record_no,
           if(feed = 'team', team_id, player_id) AS subject, {number("cell")} AS value
    FROM accepted
    JOIN (SELECT *, column_name AS slug FROM file_cells) USING (file_id, feed, record_no)
    SEMI JOIN file_slugs USING (slug)
    WHERE event_id IN (
        SELECT event_id FROM wh_match UNION SELECT event_id FROM accepted WHERE feed = 'team'
    )
), firsts AS (
    SELECT * FROM numbers WHERE subject IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, event_id, subject, slug ORDER BY file_id, record_no
    ) = 1
), stored AS (
    SELECT 'wh_team_stat' AS table_name, event_id, team_id AS subject, slug
    FROM wh_team_stat JOIN wh_metric USING (statistic_id)
    UNION ALL
    SELECT 'wh_player_stat', event_id, player_id, slug
    FROM wh_player_stat JOIN wh_metric USING (statistic_id)
)
SELECT table_name, slug, count(*) AS facts_added, {finite_sum_sql()} AS added_total
FROM firsts ANTI JOIN stored USING (table_name, event_id, subject, slug)
GROUP BY table_name, slug
"""
