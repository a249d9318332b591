"""DuckDB SQL reference implementations of the data quality checks."""

from collections.abc import Iterator

from touchline.plans.sql import DELIVERY_CTES, FEED_CTES, WAREHOUSE_CTES, text
from touchline.schema import TABLES, Table

CHECK_UNIQUE = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{",".join(key)}' AS constraint_name,
           count(*) AS violations, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
    FROM (
        SELECT count(*) AS n FROM {table.name}
        WHERE {" AND ".join(name + " IS NOT NULL" for name in key)}
        GROUP BY {", ".join(key)} HAVING n > 1
    )""" for table in TABLES for key in table.keys)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS constraint_name,
           count({field.name}) AS violations, count(DISTINCT {field.name}) AS missing_keys
    FROM {table.name}
    WHERE {field.name} NOT IN (SELECT {field.parent.primary_key} FROM {field.parent.name})"""
    for table in TABLES
    for field in table.foreign_keys
)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS constraint_name, count(*) AS violations
    FROM {table.name} WHERE {field.name} IS NULL"""
    for table in TABLES
    for field in table.fields
    if field.required
)

CHECK_LENGTHS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS constraint_name,
           {field.length} AS length_limit,
           count(*) FILTER (WHERE length({field.name}) > {field.length}) AS violations,
           CAST(max(length({field.name})) AS INTEGER) AS longest
    FROM {table.name}""" for table in TABLES for field in table.fields if field.length)


def _constraint_checks(table: Table) -> Iterator[tuple[str, str, str]]:
    for field in table.fields:
        name = field.name
        if field.required:
            yield "null", name, f"WHERE {name} IS NULL"
        if field.length:
            yield "too_long", name, f"WHERE length({name}) > {field.length}"
        if field.parent:
            parent_keys = f"SELECT {field.parent.primary_key} FROM {field.parent.name}"
            yield "missing_parent", name, f"WHERE {name} IS NOT NULL AND {name} NOT IN ({parent_keys})"
    if key := ",".join(table.unique):
        key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in table.unique)
        row_number = (
            f"row_number() OVER (PARTITION BY {key} ORDER BY {table.primary_key})"
        )
        yield "repeated_key", key, f"WHERE {key_not_null} QUALIFY {row_number} > 1"


LIST_FAULTY_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, CAST({table.primary_key} AS VARCHAR) AS row_key,
           '{violation}' AS fault, '{constraint_name}' AS constraint_name
    FROM {table.name} {condition}"""
    for table in TABLES
    for violation, constraint_name, condition in _constraint_checks(table)
)

FEED_VALUE_CONFLICTS = f"""
WITH {FEED_CTES}
SELECT feed, event_id, subject_id, slug, count(*) AS times_sent,
       first(value ORDER BY line_id) AS kept_value, last(value ORDER BY line_id) AS latest_value
FROM (
    SELECT 'team' AS feed, event_id, team_id AS subject_id, slug, line_id, value FROM team_numbers
    UNION ALL SELECT 'player', event_id, player_id, slug, line_id, value FROM player_numbers
) GROUP BY ALL HAVING count(DISTINCT value) > 1
"""

FEED_ROW_FATES = f"WITH {FEED_CTES}" + " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, count(*) AS row_count,
           count(*) FILTER (WHERE fate = 'keyless') AS keyless_rows,
           count(*) FILTER (WHERE fate = 'unknown') AS unknown_match_rows,
           count(*) FILTER (WHERE fate = 'first') AS first_rows,
           count(*) FILTER (WHERE fate = 'repeat') AS repeated_rows
    FROM (
        SELECT CASE
            WHEN event_id IS NULL OR {feed}_id IS NULL THEN 'keyless'
            WHEN (event_id IN (SELECT event_id FROM wh_match UNION SELECT event_id FROM team_rows))
                IS NOT TRUE THEN 'unknown'
            WHEN line_id = min(line_id) OVER (PARTITION BY event_id, {feed}_id) THEN 'first'
            ELSE 'repeat' END AS fate
        FROM {feed}_rows
    )""" for feed in ("team", "player"))

CHECK_CSV_FILES = f"""
WITH {DELIVERY_CTES}
SELECT file_id, feed, verdict, CAST(coalesce(len(header), 0) AS INTEGER) AS header_fields, records
FROM file_verdicts
"""

QUARANTINE_FEED_ROWS = f"""
WITH {FEED_CTES}
SELECT * FROM (
    SELECT 'team' AS feed, line_id, CASE
        WHEN event_id IS NULL OR team_id IS NULL THEN 'missing_key'
        WHEN greatest(length(event_id), length(league_id), length(season_id), length(team_id),
                      length(season_name)) > 50 OR length(team_name) > 100 THEN 'too_long'
        WHEN team_name IS NULL OR (season_id IS NOT NULL AND season_name IS NULL)
            THEN 'missing_name'
        WHEN season_id IS NOT NULL AND league_id IS NULL THEN 'season_without_league'
    END AS reason FROM team_rows
    UNION ALL
    SELECT 'player', line_id, CASE
        WHEN event_id IS NULL OR player_id IS NULL THEN 'missing_key'
        WHEN greatest(length(event_id), length(team_id), length(player_id)) > 50
            OR length(team_name) > 100 OR length(player_name) > 150 THEN 'too_long'
        WHEN player_name IS NULL OR (team_id IS NOT NULL AND team_name IS NULL) THEN 'missing_name'
    END FROM player_rows
) WHERE reason IS NOT NULL
"""

FEED_CELL_PROFILE = f"""
WITH {FEED_CTES}
SELECT feed, slug, count(line_id) FILTER (WHERE {text("cell")} IS NULL) AS missing_cells,
       count(value) AS number_cells,
       count({text("cell")}) FILTER (WHERE value IS NULL) AS junk_cells,
       count(*) FILTER (WHERE isinf(value)) AS infinite_cells,
       min(value) FILTER (WHERE isfinite(value)) AS min_value,
       max(value) FILTER (WHERE isfinite(value)) AS max_value,
       avg(value) FILTER (WHERE isfinite(value)) AS mean_value
FROM (SELECT 'team' AS feed, * FROM team_cells UNION ALL SELECT 'player', * FROM player_cells)
RIGHT JOIN feed_slugs USING (feed, slug)
GROUP BY feed, slug
"""

FEED_NAME_CONFLICTS = f"""
WITH {FEED_CTES}, counted AS (
    SELECT kind, entity_id, name, count(*) AS n FROM (
        SELECT 'team' AS kind, team_id AS entity_id, team_name AS name FROM team_rows
        UNION ALL SELECT 'team', team_id, team_name FROM player_rows
        UNION ALL SELECT 'player', player_id, player_name FROM player_rows
    ) WHERE entity_id IS NOT NULL AND name IS NOT NULL GROUP BY ALL
)
SELECT kind, entity_id, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS named_rows,
       first(name ORDER BY n DESC, name) AS usual_name, max(n) AS usual_rows
FROM counted GROUP BY kind, entity_id HAVING count(*) > 1
"""

RECONCILE_TEAM_AND_PLAYERS = f"""
WITH {WAREHOUSE_CTES}
SELECT event_id, team_id, slug, t.value AS team_value, sum(p.value) AS player_total,
       count(*) AS players, t.value - sum(p.value) AS gap
FROM team_values t JOIN player_values p USING (event_id, team_id, slug)
WHERE slug IN ('score', 'shots_total', 'chances_created')
GROUP BY event_id, team_id, slug, t.value HAVING abs(gap) > 0.000001
"""

SEASON_METRIC_COVERAGE = """
SELECT season_id, slug, count(*) AS match_count, count(t.event_id) AS with_team_facts,
       count(p.event_id) AS with_player_facts,
       count(coalesce(t.event_id, p.event_id)) / count(*) AS coverage
FROM (SELECT * FROM wh_match, wh_metric WHERE season_id IS NOT NULL) m
LEFT JOIN (SELECT DISTINCT event_id, statistic_id FROM wh_team_stat) t
    ON t.event_id = m.event_id AND t.statistic_id = m.statistic_id
LEFT JOIN (SELECT DISTINCT event_id, statistic_id FROM wh_player_stat) p
    ON p.event_id = m.event_id AND p.statistic_id = m.statistic_id
GROUP BY season_id, slug
"""

VALUE_OUTLIERS = f"""
WITH {WAREHOUSE_CTES}
SELECT table_name, stat_record_id, slug, value,
       (value - avg(value) OVER metric) / stddev_pop(value) OVER metric AS z_score
FROM (
    SELECT 'wh_team_stat' AS table_name, stat_record_id, slug, value FROM team_stat
    UNION ALL SELECT 'wh_player_stat', stat_record_id, slug, value FROM player_stat
) WHERE isfinite(value)
WINDOW metric AS (PARTITION BY table_name, slug)
QUALIFY min(value) OVER metric < max(value) OVER metric AND abs(z_score) > 6
"""
