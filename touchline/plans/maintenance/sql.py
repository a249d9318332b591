"""DuckDB SQL equivalents of the maintenance job reports."""

from touchline.plans.sql import FEED_CTES, WAREHOUSE_CTES, finite_sum_sql
from touchline.schema import FACT_TABLES, RELATIONAL_NAMES, TABLES, Table

_MATCHES_TO_DELETE_CTE = """doomed AS (
    SELECT event_id FROM wh_match
    WHERE event_id IN (SELECT target_id FROM delete_requests WHERE target_kind = 'match')
)"""

DELETE_MATCHES = f"WITH {_MATCHES_TO_DELETE_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before, count(d.event_id) AS rows_deleted,
           count(*) - count(d.event_id) AS rows_after,
           sum({value}) FILTER (WHERE d.event_id IS NULL AND isfinite({value})) AS value_total
    FROM {table} t LEFT JOIN doomed d ON d.event_id = t.event_id"""
    for table, value in {
        "wh_match": "CAST(NULL AS DOUBLE)",
        "wh_team_stat": "value",
        "wh_player_stat": "value",
    }.items()
)

DELETE_LEAGUES = """
SELECT request_id, count(DISTINCT l.league_id) AS leagues, count(DISTINCT s.season_id) AS seasons,
       count(DISTINCT m.event_id) AS blocking_matches,
       if(count(m.event_id) > 0, 'refused', 'applied') AS outcome
FROM delete_requests
LEFT JOIN wh_league l ON l.league_id = target_id
LEFT JOIN wh_season s ON s.league_id = l.league_id
LEFT JOIN wh_match m ON m.season_id = s.season_id
WHERE target_kind = 'league' GROUP BY request_id
"""

DELETE_BLOCKERS = """
SELECT *, match_rows + team_facts + player_facts > 0 AS blocked FROM (
    SELECT 'season' AS target_kind, season_id AS target_id,
           (SELECT count(*) FROM wh_match WHERE season_id = s.season_id) AS match_rows,
           0 AS team_facts, 0 AS player_facts
    FROM wh_season s
    UNION ALL
    SELECT 'team', team_id,
           (SELECT count(*) FROM wh_match WHERE t.team_id IN (home_team_id, away_team_id)),
           (SELECT count(*) FROM wh_team_stat WHERE team_id = t.team_id),
           (SELECT count(*) FROM wh_player_stat WHERE team_id = t.team_id)
    FROM wh_team t
    UNION ALL
    SELECT 'player', player_id, 0, 0,
           (SELECT count(*) FROM wh_player_stat WHERE player_id = p.player_id)
    FROM wh_player p
    UNION ALL
    SELECT 'metric', slug, 0,
           (SELECT count(*) FROM wh_team_stat WHERE statistic_id = c.statistic_id),
           (SELECT count(*) FROM wh_player_stat WHERE statistic_id = c.statistic_id)
    FROM wh_metric c
) SEMI JOIN delete_requests USING (target_kind, target_id)
"""

DELETE_UNUSED = f"WITH judged AS ({DELETE_BLOCKERS})" + " UNION ALL ".join(
    f"""
    SELECT 'wh_{kind}' AS table_name, (SELECT count(*) FROM wh_{kind}) AS rows_before,
           count(*) AS rows_deleted, (SELECT count(*) FROM wh_{kind}) - count(*) AS rows_after
    FROM judged WHERE target_kind = '{kind}' AND NOT blocked"""
    for kind in ("season", "team", "player", "metric")
)

REPAIR_FACTS = """
WITH facts AS (
    SELECT 'wh_team_stat' AS table_name, team_id AS subject, * FROM wh_team_stat
    UNION ALL BY NAME
    SELECT 'wh_player_stat' AS table_name, player_id AS subject, * FROM wh_player_stat
), checked AS (
    SELECT *, CASE
        WHEN event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM wh_match)
            THEN 'unknown_match'
        WHEN player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM wh_player)
            THEN 'unknown_player'
        WHEN team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM wh_team)
            THEN 'unknown_team'
        WHEN statistic_id IS NOT NULL AND statistic_id NOT IN (SELECT statistic_id FROM wh_metric)
            THEN 'unknown_metric'
    END AS reason FROM facts
)
SELECT table_name, stat_record_id, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT table_name, stat_record_id, 'repeated_key' FROM checked
WHERE reason IS NULL AND event_id IS NOT NULL AND subject IS NOT NULL AND statistic_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY table_name, event_id, subject, statistic_id ORDER BY stat_record_id
) > 1
"""

UPSERT_CORRECTED_FACTS = f"""
WITH {FEED_CTES}, latest AS (
    SELECT event_id, team_id, slug, statistic_id, value AS new_value
    FROM team_numbers JOIN wh_metric USING (slug) SEMI JOIN wh_match USING (event_id)
    QUALIFY row_number() OVER (PARTITION BY event_id, team_id, slug ORDER BY line_id DESC) = 1
)
SELECT event_id, team_id, slug, if(stat_record_id IS NULL, 'insert', 'update') AS action,
       value AS old_value, new_value
FROM latest LEFT JOIN wh_team_stat USING (event_id, team_id, statistic_id)
WHERE value IS DISTINCT FROM new_value
QUALIFY row_number() OVER (PARTITION BY event_id, team_id, slug ORDER BY stat_record_id) = 1
"""

REPLACE_MATCHES_ATOMICALLY = f"""
WITH {FEED_CTES}
SELECT event_id, (SELECT count(*) FROM wh_player_stat WHERE event_id = f.event_id) AS facts_removed,
       count(*) AS facts_written, {finite_sum_sql()} AS value_total
FROM player_firsts f SEMI JOIN wh_metric USING (slug) SEMI JOIN wh_match USING (event_id)
GROUP BY f.event_id
"""

REFRESH_PLAYER_TOTALS = f"""
WITH {WAREHOUSE_CTES}, {_MATCHES_TO_DELETE_CTE}
SELECT player_id, slug, count(*) AS facts, round(sum(value), 6) AS total
FROM player_stat ANTI JOIN doomed USING (event_id)
WHERE player_id IS NOT NULL AND isfinite(value) GROUP BY ALL
"""

WRITE_CLUSTERED = f"""
SELECT table_name, filter_value, count(*) AS row_count, count(DISTINCT event_id) AS event_count,
       {finite_sum_sql()} AS value_total
FROM (
    SELECT 'wh_match' AS table_name, season_id AS filter_value, event_id, NULL AS value
    FROM wh_match
    UNION ALL SELECT 'wh_team_stat', CAST(statistic_id AS TEXT), event_id, value FROM wh_team_stat
    UNION ALL
    SELECT 'wh_player_stat', CAST(statistic_id AS TEXT), event_id, value FROM wh_player_stat
) GROUP BY ALL
"""

EXPORT_WIDE_TEAM_SHEET = f"""
WITH {WAREHOUSE_CTES}
SELECT event_id, team_id, season_id, name AS team,
       CASE team_id WHEN home_team_id THEN 'home' WHEN away_team_id THEN 'away' END AS side,
       arg_min(value, stat_record_id) FILTER (WHERE slug = 'score') AS score,
       arg_min(value, stat_record_id) FILTER (WHERE slug = 'ball_possession') AS ball_possession,
       arg_min(value, stat_record_id) FILTER (WHERE slug = 'shots_total') AS shots_total,
       arg_min(value, stat_record_id) FILTER (WHERE slug = 'chances_created') AS chances_created
FROM team_stat JOIN wh_match USING (event_id) LEFT JOIN wh_team USING (team_id)
WHERE team_id IS NOT NULL AND slug IN ('score', 'ball_possession', 'shots_total', 'chances_created')
GROUP BY ALL
"""

EXPORT_FACTS_TO_DATABASE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, statistic_id, count(*) AS row_count,
           max(stat_record_id) AS max_record_id, sum(value) AS value_total
    FROM {table} WHERE isfinite(value) GROUP BY statistic_id"""
    for table in ("wh_team_stat", "wh_player_stat")
)

MERGE_DUPLICATE_METRICS = """
WITH metrics AS (
    SELECT statistic_id, slug AS old_slug, min(statistic_id) OVER namesakes AS new_id,
           arg_min(slug, statistic_id) OVER namesakes AS new_slug
    FROM wh_metric WINDOW namesakes AS (PARTITION BY display_name)
)""" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, stat_record_id, old_slug, new_slug, CASE
        WHEN event_id IS NULL OR {subject} IS NULL OR row_number() OVER (
            PARTITION BY event_id, {subject}, new_id ORDER BY statistic_id <> new_id, stat_record_id
        ) = 1 THEN 'moved' ELSE 'dropped' END AS action
    FROM {table} JOIN metrics USING (statistic_id) QUALIFY statistic_id <> new_id"""
    for table, subject in {
        "wh_team_stat": "team_id",
        "wh_player_stat": "player_id",
    }.items()
)


def _value(table: Table) -> str:
    return "value" if table in FACT_TABLES else "CAST(NULL AS DOUBLE)"


def _validation_cte(table: Table) -> str:
    """Build a CTE that adds each row's constraint violation as `reason`, or null if it is valid."""
    null_checks = [f"{field.name} IS NULL" for field in table.fields if field.required]
    length_checks = [
        f"length({field.name}) > {field.length}"
        for field in table.fields
        if field.length
    ]
    orphan_checks = [
        f"""{field.name} IS NOT NULL AND {field.name} NOT IN (
            SELECT {field.parent.primary_key} FROM judged_{field.parent} WHERE reason IS NULL)"""
        for field in table.foreign_keys
    ]
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in table.natural_key)
    return f"""judged_{table} AS (
    SELECT *, coalesce(fault, CASE WHEN {key_not_null} AND row_number() OVER (
        PARTITION BY fault, {", ".join(table.natural_key)} ORDER BY {table.primary_key}
    ) > 1 THEN 'repeated' END) AS reason
    FROM (
        SELECT *, CASE WHEN {" OR ".join(null_checks)} THEN 'null'
            WHEN {" OR ".join(length_checks)} THEN 'overlong'
            WHEN {" OR ".join(orphan_checks) or "false"} THEN 'orphan' END AS fault
        FROM {table}
    ))"""


EXPORT_RELATIONAL_DUMP = f"WITH {', '.join(map(_validation_cte, TABLES))}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS source_rows,
           count(*) FILTER (WHERE reason = 'null') AS null_rows,
           count(*) FILTER (WHERE reason = 'overlong') AS overlong_rows,
           count(*) FILTER (WHERE reason = 'orphan') AS orphan_rows,
           count(*) FILTER (WHERE reason = 'repeated') AS repeated_rows,
           count(*) FILTER (WHERE reason IS NULL) AS dumped_rows,
           {finite_sum_sql(f"if(reason IS NULL, {_value(table)}, NULL)")} AS value_total
    FROM judged_{table}""" for table, name in RELATIONAL_NAMES.items()
)

SPLIT_WAREHOUSE_BY_LEAGUE = """
WITH of_wh_league AS (
    SELECT league_id FROM wh_league
), of_wh_season AS (
    SELECT league_id, season_id FROM wh_season JOIN wh_league USING (league_id)
), of_wh_match AS (
    SELECT * FROM wh_match JOIN of_wh_season USING (season_id)
), of_wh_team_stat AS (
    SELECT league_id, f.* FROM wh_team_stat f JOIN of_wh_match USING (event_id)
), of_wh_player_stat AS (
    SELECT league_id, f.* FROM wh_player_stat f JOIN of_wh_match USING (event_id)
), of_wh_team AS (
    SELECT * FROM wh_team JOIN (
        SELECT league_id, team_id FROM of_wh_team_stat
        UNION SELECT league_id, team_id FROM of_wh_player_stat
        UNION SELECT league_id, home_team_id FROM of_wh_match
        UNION SELECT league_id, away_team_id FROM of_wh_match
    ) USING (team_id)
), of_wh_player AS (
    SELECT DISTINCT league_id, player_id FROM wh_player JOIN of_wh_player_stat USING (player_id)
), of_wh_metric AS (
    SELECT * FROM wh_metric JOIN (
        SELECT league_id, statistic_id FROM of_wh_team_stat
        UNION SELECT league_id, statistic_id FROM of_wh_player_stat
    ) USING (statistic_id)
)""" + " UNION ALL ".join(
    f"""
    SELECT l.league_id, '{table}' AS table_name, count(t.league_id) AS row_count,
           {finite_sum_sql(_value(table))} AS value_total
    FROM wh_league l LEFT JOIN of_{table} t ON t.league_id = l.league_id GROUP BY l.league_id"""
    for table in TABLES
)
