"""DuckDB SQL equivalent of the Elo ratings, the only model with an exact result."""

from touchline.plans.sql import FEED_CTES

TEAM_ELO_RATINGS = f"""
WITH RECURSIVE {FEED_CTES}, sides AS (
    SELECT * FROM team_rows
    WHERE team_id IS NOT NULL AND sent_at IS NOT NULL AND isfinite(score)
      AND team_qualifier IN ('home', 'away')
    QUALIFY row_number() OVER (PARTITION BY event_id, team_qualifier ORDER BY line_id) = 1
), games AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY month_start) AS month_no FROM (
        SELECT own.team_id, other.team_id AS opponent,
               CAST(date_trunc(
                   'month', if(own.team_qualifier = 'home', own.sent_at, other.sent_at)
               ) AS DATE) AS month_start,
               (sign(own.score - other.score) + 1) / 2 AS got
        FROM sides own JOIN sides other USING (event_id) WHERE own.team_id <> other.team_id
    )
), ratings (month_no, team_id, rating) AS (
    SELECT DISTINCT 0, team_id, CAST(1500 AS DOUBLE) FROM games
    UNION ALL
    SELECT own.month_no + 1, own.team_id, own.rating + coalesce(
        32 * avg(got - 1 / (1 + pow(10, (other.rating - own.rating) / 400))), 0
    )
    FROM ratings own
    LEFT JOIN games ON games.team_id = own.team_id AND games.month_no = own.month_no + 1
    LEFT JOIN ratings other ON other.team_id = games.opponent
    WHERE own.month_no < (SELECT max(month_no) FROM games)
    GROUP BY own.month_no, own.team_id, own.rating
)
SELECT team_id, month_start, count(*) AS match_count, rating
FROM games JOIN ratings USING (month_no, team_id) GROUP BY ALL
"""
