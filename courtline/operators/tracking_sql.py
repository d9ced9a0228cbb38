"""Reference SQL (DuckDB dialect) for the accuracy-ledger jobs."""

from courtline.operators.cleaning_sql import CLEAN_LOG_CTE

_ACTUALS = """
actuals AS (
  SELECT personId, gameId, firstName || ' ' || lastName AS Name, gameDate AS Game_Date, opponentteamName AS Opp,
         points AS Actual_PTS, reboundsTotal AS Actual_REB, assists AS Actual_AST,
         points + reboundsTotal + assists AS Actual_PRA
  FROM log),
unique_actuals AS (
  SELECT Name, Game_Date, Opp, any_value(Actual_PTS) AS a_pts, any_value(Actual_REB) AS a_reb,
         any_value(Actual_AST) AS a_ast, any_value(Actual_PRA) AS a_pra
  FROM actuals WHERE Name IS NOT NULL AND Game_Date IS NOT NULL AND Opp IS NOT NULL
  GROUP BY Name, Game_Date, Opp HAVING count(*) = 1)
"""

_BOARD = """
board_{m} AS (
  SELECT Game_Date, Name, Team, Opp, arg_max(Game_Time, createdAt) AS Game_Time,
         arg_max(Proj_PTS, createdAt) AS Proj_PTS, arg_max(Proj_REB, createdAt) AS Proj_REB,
         arg_max(Proj_AST, createdAt) AS Proj_AST, arg_max(Total_PRA, createdAt) AS Total_PRA
  FROM model_boards WHERE model = '{m}' GROUP BY Game_Date, Name, Team, Opp)
"""

PREPARE_ACTUALS_SQL = f"WITH {CLEAN_LOG_CTE}, {_ACTUALS} SELECT * FROM actuals"

BACKFILL_ACTUALS_SQL = f"""
WITH {CLEAN_LOG_CTE}, {_ACTUALS}
SELECT l.Name, l.Team, l.Opp, l.Game_Date, l.Proj_PTS,
       coalesce(l.Actual_PTS, u.a_pts) AS Actual_PTS, coalesce(l.Actual_REB, u.a_reb) AS Actual_REB,
       coalesce(l.Actual_AST, u.a_ast) AS Actual_AST, coalesce(l.Actual_PRA, u.a_pra) AS Actual_PRA
FROM projection_ledger l
LEFT JOIN unique_actuals u ON l.Name = u.Name AND l.Game_Date = u.Game_Date AND l.Opp = u.Opp
"""

MERGE_MODEL_COLUMNS_SQL = f"""
WITH {_BOARD.format(m="xgb")}
SELECT l.Game_Date, l.Name, l.Team, l.Opp,
       coalesce(l.XGB_PTS, x.Proj_PTS) AS XGB_PTS, coalesce(l.XGB_REB, x.Proj_REB) AS XGB_REB,
       coalesce(l.XGB_AST, x.Proj_AST) AS XGB_AST, coalesce(l.XGB_PRA, x.Total_PRA) AS XGB_PRA
FROM projection_ledger l
LEFT JOIN board_xgb x ON l.Game_Date = x.Game_Date AND l.Name = x.Name AND l.Team = x.Team AND l.Opp = x.Opp
"""

APPEND_NEW_PROJECTIONS_SQL = f"""
WITH {_BOARD.format(m="lstm")}
SELECT Game_Date, Name, Team, Opp, Proj_PTS, Proj_REB, Proj_AST, Total_PRA, Actual_PTS FROM projection_ledger
UNION ALL
SELECT b.Game_Date, b.Name, b.Team, b.Opp, b.Proj_PTS, b.Proj_REB, b.Proj_AST, b.Total_PRA, NULL
FROM board_lstm b
WHERE NOT EXISTS (SELECT 1 FROM projection_ledger l
                  WHERE l.Game_Date = b.Game_Date AND l.Name = b.Name AND l.Team = b.Team AND l.Opp = b.Opp)
"""

UPDATE_ACCURACY_LEDGER_SQL = f"""
WITH {CLEAN_LOG_CTE}, {_ACTUALS}, {_BOARD.format(m="lstm")}, {_BOARD.format(m="xgb")},
stacked AS (
  SELECT Game_Date, Name, Team, Opp, Game_Time, Proj_PTS, Proj_REB, Proj_AST, Total_PRA,
         XGB_PTS, XGB_REB, XGB_AST, XGB_PRA, Actual_PTS, Actual_REB, Actual_AST, Actual_PRA
  FROM projection_ledger
  UNION ALL
  SELECT b.Game_Date, b.Name, b.Team, b.Opp, b.Game_Time, b.Proj_PTS, b.Proj_REB, b.Proj_AST, b.Total_PRA,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM board_lstm b
  WHERE NOT EXISTS (SELECT 1 FROM projection_ledger l
                    WHERE l.Game_Date = b.Game_Date AND l.Name = b.Name AND l.Team = b.Team AND l.Opp = b.Opp))
SELECT s.Game_Date, s.Name, s.Team, s.Opp, s.Game_Time, s.Proj_PTS, s.Proj_REB, s.Proj_AST, s.Total_PRA,
       coalesce(s.XGB_PTS, x.Proj_PTS) AS XGB_PTS, coalesce(s.XGB_REB, x.Proj_REB) AS XGB_REB,
       coalesce(s.XGB_AST, x.Proj_AST) AS XGB_AST, coalesce(s.XGB_PRA, x.Total_PRA) AS XGB_PRA,
       coalesce(s.Actual_PTS, u.a_pts) AS Actual_PTS, coalesce(s.Actual_REB, u.a_reb) AS Actual_REB,
       coalesce(s.Actual_AST, u.a_ast) AS Actual_AST, coalesce(s.Actual_PRA, u.a_pra) AS Actual_PRA
FROM stacked s
LEFT JOIN board_xgb x ON s.Game_Date = x.Game_Date AND s.Name = x.Name AND s.Team = x.Team AND s.Opp = x.Opp
LEFT JOIN unique_actuals u ON s.Name = u.Name AND s.Game_Date = u.Game_Date AND s.Opp = u.Opp
"""

_LEDGER = """Game_Date, Name, Team, Opp, Game_Time, Proj_PTS, Proj_REB, Proj_AST, Total_PRA, XGB_PTS, XGB_REB,
       XGB_AST, XGB_PRA, Actual_PTS, Actual_REB, Actual_AST, Actual_PRA"""

LEDGER_COMPACTION_SQL = f"""
WITH versions AS (
  SELECT {_LEDGER}, writtenAt AS moment, 0 AS is_change, rowId AS number FROM ledger_snapshots
  UNION ALL SELECT {_LEDGER}, changedAt, 1, changeId FROM ledger_changes)
SELECT {_LEDGER} FROM versions
QUALIFY row_number() OVER (PARTITION BY Game_Date, Name, Team, Opp
                           ORDER BY moment DESC, is_change DESC, number DESC) = 1
"""

OVER_UNDER_HIT_RATE_SQL = """
WITH results AS (
  SELECT Game_Date, Name, Team, Opp, any_value(Actual_PTS) AS result FROM projection_ledger
  WHERE Actual_PTS IS NOT NULL GROUP BY ALL HAVING count(DISTINCT Actual_PTS) = 1),
counts AS (
  SELECT bookmaker, Game_Date, count(*) AS edges, count(result) AS settled,
         count(*) FILTER (result = line) AS pushes,
         count(*) FILTER ((result > line AND recommendation = 1) OR (result < line AND recommendation = 0)) AS hits
  FROM published_edges LEFT JOIN results USING (Game_Date, Name, Team, Opp) GROUP BY bookmaker, Game_Date)
SELECT *, hits / nullif(settled - pushes, 0) AS hit_rate FROM counts
"""

TOP_PICK_RECORD_SQL = """
WITH results AS (
  SELECT Game_Date, Name, Team, Opp, any_value(Actual_PTS) AS result FROM projection_ledger
  WHERE Actual_PTS IS NOT NULL GROUP BY ALL HAVING count(DISTINCT Actual_PTS) = 1),
best AS (
  SELECT *, round(abs(projection - line), 2) AS edge FROM published_edges
  QUALIFY row_number() OVER (PARTITION BY Game_Date, Name, Team, Opp ORDER BY edge DESC, publishedAt DESC, edgeId DESC) = 1),
picks AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Game_Date ORDER BY edge DESC, publishedAt DESC, edgeId DESC) AS INTEGER) AS pick_rank
  FROM best QUALIFY pick_rank <= 10),
judged AS (
  SELECT p.*, CASE WHEN result IS NULL THEN NULL WHEN result = line THEN 'push'
                   WHEN (result > line) = (recommendation = 1) THEN 'hit' ELSE 'miss' END AS outcome
  FROM picks p LEFT JOIN results USING (Game_Date, Name, Team, Opp))
SELECT Game_Date, pick_rank, edgeId, Name, bookmaker, edge, outcome,
       count(*) FILTER (outcome = 'hit') OVER (ORDER BY Game_Date) AS record_hits,
       count(*) FILTER (outcome = 'miss') OVER (ORDER BY Game_Date) AS record_misses
FROM judged
"""
