"""Common table expressions shared by the DuckDB reference queries.

The reference queries favour clarity, using plain windows and self-joins, and share no logic with
the Spark jobs. They expect each input table to be registered as a view of the same name. The tests
compare their results with Spark's.
"""

from touchline.feeds import ARRIVAL_COLUMNS, METADATA_COLUMNS
from touchline.functions.cells import MISSING_TOKENS


def sql_literal_list(values) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(f"'{value}'" for value in values)


def text(cell: str) -> str:
    """Build SQL that returns the cell, or null if it holds a missing-value token."""
    return (
        f"CASE WHEN {cell} NOT IN ({sql_literal_list(MISSING_TOKENS)}) THEN {cell} END"
    )


def clean_id_sql(cell: str) -> str:
    """Build SQL that trims whitespace from an id, returning null if it is missing or blank."""
    whitespace = r"[\pZ\x09-\x0d\x1c-\x1f\x85]+"
    return f"nullif(regexp_replace({text(cell)}, '^{whitespace}|{whitespace}$', '', 'g'), '')"


def number(cell: str) -> str:
    """Build SQL that parses the cell as a number, returning null if it is invalid."""
    cleaned = (
        rf"lower(regexp_replace({cell}, '^[ \x09-\x0d]+|[ \x09-\x0d]+$', '', 'g'))"
    )
    pattern = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    return (
        f"CASE WHEN {cleaned} = 'true' THEN 1 WHEN {cleaned} = 'false' THEN 0"
        f" WHEN regexp_full_match({cleaned}, '{pattern}') THEN TRY_CAST({cleaned} AS DOUBLE) END"
    )


def round_sql(value: str, scale: int = 2) -> str:
    """Build SQL that reduces a value to 15 significant digits, then rounds half away from zero."""
    decimal_value = f"TRY_CAST(printf('%.15g', {value}) AS DECIMAL(38, 20))"
    return f"coalesce(CAST(round({decimal_value}, {scale}) AS DOUBLE), {value})"


def finite_sum_sql(value: str = "value") -> str:
    """Build SQL that sums the finite values, returning null if there are none."""
    return f"sum({value}) FILTER (WHERE isfinite({value}))"


_NON_METRIC_COLUMNS = sql_literal_list(ARRIVAL_COLUMNS + METADATA_COLUMNS)

# Both feeds as parsed rows (`*_rows`), in long format (`*_cells`) and as distinct metric `slugs`.
FEED_CTES = f"""
team_rows AS (
    SELECT line_id, sent_at, {clean_id_sql("event_id")} AS event_id, {clean_id_sql("team_id")} AS team_id,
           {clean_id_sql("league_id")} AS league_id, {clean_id_sql("season_id")} AS season_id,
           {text("season_name")} AS season_name, {text("team_name")} AS team_name,
           {text("team_qualifier")} AS team_qualifier, {number("score")} AS score
    FROM team_feed
), player_rows AS (
    SELECT line_id, sent_at, {clean_id_sql("event_id")} AS event_id, {clean_id_sql("team_id")} AS team_id,
           {clean_id_sql("player_id")} AS player_id, {text("team_name")} AS team_name,
           {text("player_name")} AS player_name
    FROM player_feed
), team_cells AS (
    SELECT line_id, slug, cell, {number("cell")} AS value
    FROM team_feed
    UNPIVOT INCLUDE NULLS (cell FOR slug IN (COLUMNS(lambda c: c NOT IN ({_NON_METRIC_COLUMNS}))))
), player_cells AS (
    SELECT line_id, slug, cell, {number("cell")} AS value
    FROM player_feed
    UNPIVOT INCLUDE NULLS (cell FOR slug IN (COLUMNS(lambda c: c NOT IN ({_NON_METRIC_COLUMNS}))))
), team_numbers AS (
    SELECT line_id, event_id, team_id, slug, value
    FROM team_rows JOIN team_cells USING (line_id)
    WHERE event_id IS NOT NULL AND team_id IS NOT NULL AND value IS NOT NULL
), player_numbers AS (
    SELECT line_id, event_id, player_id, team_id, slug, value
    FROM player_rows JOIN player_cells USING (line_id)
    WHERE event_id IS NOT NULL AND player_id IS NOT NULL AND value IS NOT NULL
), team_firsts AS (
    SELECT * FROM team_numbers
    QUALIFY row_number() OVER (PARTITION BY event_id, team_id, slug ORDER BY line_id) = 1
), player_firsts AS (
    SELECT * FROM player_numbers
    QUALIFY row_number() OVER (PARTITION BY event_id, player_id, slug ORDER BY line_id) = 1
), feed_slugs AS (
    SELECT * FROM (
        SELECT 'team' AS feed, column_name AS slug FROM (DESCRIBE team_feed)
        UNION SELECT 'player', column_name FROM (DESCRIBE player_feed)
    ) WHERE slug NOT IN ({_NON_METRIC_COLUMNS})
), slugs AS (
    SELECT DISTINCT slug FROM feed_slugs
)"""

# Delivered files split into `file_lines`, validated (`file_verdicts`) and parsed (`file_cells`).
DELIVERY_CTES = rf"""
file_texts AS (
    SELECT file_id, list_filter(
        regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n'),
        lambda line: line <> ''
    ) AS lines
    FROM csv_files
), file_lines AS (
    SELECT file_id, position - 1 AS record_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
          FROM file_texts)
), file_shapes AS (
    SELECT file_id, feed, any_value(fields) FILTER (WHERE record_no = 0) AS header,
           max(len(fields)) AS widest, coalesce(max(record_no), 0) AS records
    FROM csv_files LEFT JOIN file_lines USING (file_id)
    GROUP BY file_id, feed
), file_verdicts AS (
    SELECT *, CASE
        WHEN header IS NULL THEN 'no_header'
        WHEN list_unique(list_transform(header, lambda h: lower(h))) < len(header)
            THEN 'repeated_header'
        WHEN NOT list_has_all(header, ['event_id', 'team_id', 'team_name'] || CASE feed
            WHEN 'team' THEN ['league_id', 'season_id', 'season_name', 'team_qualifier']
            ELSE ['player_id', 'player_name'] END) THEN 'missing_column'
        WHEN widest > len(header) THEN 'extra_fields'
        ELSE 'ok' END AS verdict
    FROM file_shapes
), file_slugs AS (
    SELECT * FROM (SELECT file_id, unnest(header) AS slug FROM file_verdicts WHERE verdict = 'ok')
    WHERE slug NOT IN ({sql_literal_list(METADATA_COLUMNS)})
), file_cells AS (
    SELECT * FROM (
        SELECT file_id, feed, record_no, unnest(header) AS column_name, unnest(fields) AS cell
        FROM file_verdicts JOIN file_lines USING (file_id)
        WHERE verdict = 'ok' AND record_no > 0
    ) WHERE {text("cell")} IS NOT NULL
)"""

# Stored facts with their slug, the first finite value per key, and match `results`.
WAREHOUSE_CTES = """
team_stat AS (
    SELECT * FROM wh_team_stat JOIN wh_metric USING (statistic_id)
), player_stat AS (
    SELECT * FROM wh_player_stat JOIN wh_metric USING (statistic_id)
), team_values AS (
    SELECT * FROM team_stat WHERE isfinite(value) AND event_id IS NOT NULL AND team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, team_id, slug ORDER BY stat_record_id) = 1
), player_values AS (
    SELECT * FROM player_stat
    WHERE isfinite(value) AND event_id IS NOT NULL AND player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, player_id, slug ORDER BY stat_record_id) = 1
), results AS (
    SELECT m.*, h.value AS home_goals, a.value AS away_goals
    FROM wh_match m
    JOIN team_values h ON h.event_id = m.event_id AND h.team_id = m.home_team_id
    JOIN team_values a ON a.event_id = m.event_id AND a.team_id = m.away_team_id
    WHERE m.home_team_id <> m.away_team_id AND h.slug = 'score' AND a.slug = 'score'
)"""

DISPLAY_NAME = r"""coalesce(array_to_string(list_transform(
    regexp_extract_all(replace(slug, '_', ' '), '\pL[\pL\pM]*|\PL+'),
    lambda run: upper(run[1]) || lower(run[2:])
), ''), '')"""
