"""Reference SQL (DuckDB dialect) for the folder scan and the per-player writer."""

from courtline.operators.cleaning_sql import CLEAN_LOG_CTE

READ_DATASET_FOLDER_SQL = """
SELECT 'injury_reports' AS "table", count(*) AS rows, NULL AS id_column, 'gameDate' AS date_column
FROM injury_reports
UNION ALL SELECT 'player_games', count(*), 'personId', 'gameDateTimeEst' FROM player_games
UNION ALL SELECT 'players', count(*), 'personId', NULL FROM players
UNION ALL SELECT 'team_games', count(*), 'teamId', 'gameDate' FROM team_games
"""

WRITE_PER_PLAYER_SQL = f"""
WITH {CLEAN_LOG_CTE}
SELECT personId,
       regexp_replace(CAST(personId AS VARCHAR) || '_' || arg_max(firstName || '_' || lastName, (gameDate, gameId)),
                      '[^A-Za-z0-9_\\-]', '', 'g') AS folder,
       count(*) AS rows
FROM log GROUP BY personId
"""
