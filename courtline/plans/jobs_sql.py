"""Reference SQL (DuckDB dialect) for the end-to-end jobs composed in ``jobs``."""

from courtline.operators.markets_sql import OUTCOMES_CTE
from courtline.operators.slate_sql import BASELINE_PROJECTION_BOARD_SQL

TONIGHT_LINE_EDGES_SQL = f"""
WITH board_rows AS ({BASELINE_PROJECTION_BOARD_SQL}),
{OUTCOMES_CTE},
latest AS (SELECT eventId, arg_max(payloadId, (fetchedAt, payloadId)) AS payloadId FROM odds_payloads GROUP BY eventId),
board AS (
  SELECT Name, Proj_PTS AS projection FROM board_rows
  WHERE Game_Date = (SELECT max(Game_Date) FROM board_rows)
  QUALIFY row_number() OVER (PARTITION BY Name ORDER BY Game_Time, Total_PRA DESC, Proj_PTS) = 1),
pl AS (
  SELECT *, CASE WHEN description IS NOT NULL THEN description
                 WHEN name NOT IN ('Over', 'Under') THEN name END AS player
  FROM outcomes
  WHERE payloadId IN (SELECT payloadId FROM latest) AND market = 'player_points' AND line IS NOT NULL
    AND CAST(timezone('America/New_York', commence_time) AS DATE) = (SELECT max(Game_Date) FROM board_rows)),
lines AS (
  SELECT player, bookmaker, arg_min(line, (fetchedAt, payloadId, bm_pos, mk_pos, pos)) AS line
  FROM pl WHERE player IS NOT NULL GROUP BY player, bookmaker)
SELECT l.player, l.bookmaker, b.projection, l.line, b.projection - l.line AS difference,
       CAST(CASE WHEN b.projection - l.line > 0 THEN 1 ELSE 0 END AS INTEGER) AS recommendation
FROM board b JOIN lines l ON b.Name = l.player
WHERE b.projection - l.line <> 0 AND b.projection <> 0
"""

READ_SERVING_TABLE_SQL = """
SELECT Name AS name, Team AS team, Opp AS opponent, Proj_PTS AS points, Proj_REB AS rebounds, Proj_AST AS assists,
       Total_PRA AS pra, strftime(Game_Date, '%Y-%m-%d') AS date
FROM (SELECT DISTINCT * FROM model_boards WHERE model = 'lstm')
WHERE Game_Date = (SELECT max(Game_Date) FROM model_boards WHERE model = 'lstm')
"""
