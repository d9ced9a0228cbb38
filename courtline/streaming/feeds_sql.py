"""Reference SQL (DuckDB dialect) for the streams: once all input has arrived
each stream must hold exactly what its batch twin computes."""

from courtline.operators.cleaning_sql import LATEST_BOX_SCORES_SQL
from courtline.operators.markets_sql import PIVOT_PROPS_SQL

STREAM_BOX_SCORES_SQL = LATEST_BOX_SCORES_SQL

STREAM_ODDS_PROPS_SQL = PIVOT_PROPS_SQL

STREAM_INJURY_STATUS_SQL = """
WITH r AS (
  SELECT trim(playerName) AS n, currentStatus, CAST(try_strptime(gameDate, '%m/%d/%Y') AS DATE) AS game_date,
         reportedAt, reportId
  FROM injury_reports WHERE playerName IS NOT NULL AND currentStatus IS NOT NULL),
named AS (
  SELECT CASE WHEN len(string_split(n, ',')) = 2
              THEN trim(string_split(n, ',')[2]) || ' ' || trim(string_split(n, ',')[1]) ELSE n END AS name,
         currentStatus, game_date, reportedAt, reportId
  FROM r)
SELECT name, currentStatus, game_date, reportedAt FROM named
QUALIFY row_number() OVER (PARTITION BY name ORDER BY reportedAt DESC, reportId DESC, currentStatus) = 1
"""
