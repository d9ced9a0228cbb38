"""Reference SQL (DuckDB dialect) for the accuracy reports, board views and prediction jobs."""

from courtline.operators.markets_sql import CURRENT_PREDICTIONS_CTE, LINE_EDGES_CTE


def _mae(actual: str, proj: str) -> str:
    return f"avg(abs({actual} - {proj}))"


_STATS = (("PTS", "pts"), ("REB", "reb"), ("AST", "ast"))

_DAILY = f"""
daily AS (
  SELECT Game_Date,
         {", ".join(f"{_mae('Actual_' + s, 'Proj_' + s)} AS lstm_dist_{x}" for s, x in _STATS)},
         {", ".join(f"{_mae('Actual_' + s, 'XGB_' + s)} AS xgb_dist_{x}" for s, x in _STATS)}
  FROM projection_ledger WHERE Actual_PTS IS NOT NULL GROUP BY Game_Date)
"""

DAILY_ERROR_REPORT_SQL = f"WITH {_DAILY} SELECT * FROM daily"

OVERALL_MAE_SQL = f"""
SELECT {", ".join(f"{_mae('Actual_' + s, 'Proj_' + s)} AS lstm_{x}" for s, x in _STATS)},
       {", ".join(f"{_mae('Actual_' + s, 'XGB_' + s)} AS xgb_{x}" for s, x in _STATS)}
FROM projection_ledger WHERE Actual_PTS IS NOT NULL
"""

PROJECTION_BIAS_SQL = """
SELECT Game_Date, avg(Actual_PTS - Proj_PTS) AS bias, count(Actual_PTS - Proj_PTS) AS n
FROM projection_ledger GROUP BY ROLLUP (Game_Date)
"""

_COLS = [f"{m}_dist_{x}" for m in ("lstm", "xgb") for _, x in _STATS]
MEAN_OF_DAILY_ERRORS_SQL = f"""
WITH {_DAILY}
SELECT {", ".join(f"CAST(round(CAST(avg({c}) AS DECIMAL(30, 12)), 2) AS DOUBLE) AS {c}" for c in _COLS)}
FROM daily
"""

CLOSE_PROJECTIONS_SQL = """
SELECT Game_Date, Name, Team, Opp, Proj_PTS, Actual_PTS, Actual_PTS - Proj_PTS AS error
FROM projection_ledger
WHERE Actual_PTS IS NOT NULL AND Proj_PTS IS NOT NULL AND Actual_PTS <> 0 AND Proj_PTS <> 0
  AND abs(Actual_PTS - Proj_PTS) <= 3
"""

REFRESH_PLAYER_PREDICTIONS_SQL = f"""
WITH {CURRENT_PREDICTIONS_CTE}
SELECT model, personId, predictionId, firstName, lastName, playerteamName, opponentteamName, Date,
       predictedPoints, MSE, confidence, createdAt
FROM current
"""

BLEND_PREDICTIONS_SQL = f"""
WITH {CURRENT_PREDICTIONS_CTE},
lr AS (SELECT * FROM current WHERE model = 'linear'),
rf AS (SELECT * FROM current WHERE model = 'forest'),
j AS (
  SELECT lr.personId, lr.firstName, lr.lastName, lr.Date, lr.predictedPoints AS p_l, rf.predictedPoints AS p_f,
         lr.MSE AS MSE_lr, rf.MSE AS MSE_rf,
         CASE WHEN lr.MSE > 0 THEN lr.MSE ELSE 0.001 END AS m_l,
         CASE WHEN rf.MSE > 0 THEN rf.MSE ELSE 0.001 END AS m_f
  FROM lr JOIN rf ON lr.personId = rf.personId AND lr.firstName = rf.firstName AND lr.lastName = rf.lastName
                 AND lr.Date = rf.Date)
SELECT personId, firstName, lastName, Date,
       round_even((p_l / m_l + p_f / m_f) / (1 / m_l + 1 / m_f) * 100, 0) / 100 AS predictedPoints, MSE_lr, MSE_rf
FROM j
"""

RELIABLE_PLAYERS_SQL = f"""
WITH {CURRENT_PREDICTIONS_CTE},
lin AS (SELECT * FROM current WHERE model = 'linear'),
s AS (SELECT avg(MSE) AS mean_mse, median(MSE) AS median_mse FROM lin WHERE MSE IS NOT NULL)
SELECT personId, predictedPoints, MSE, MSE < median_mse AS below_median, mean_mse, median_mse
FROM lin, s WHERE predictedPoints > 10 AND MSE < mean_mse
"""

TOP_PROJECTED_PLAYERS_SQL = f"""
WITH {CURRENT_PREDICTIONS_CTE},
lin AS (SELECT personId, predictedPoints, MSE FROM current WHERE model = 'linear'),
pts AS (SELECT 'points' AS board, CAST(row_number() OVER (ORDER BY predictedPoints DESC, personId) AS INTEGER) AS rank,
               personId, predictedPoints, MSE FROM lin),
mse AS (SELECT 'mse' AS board, CAST(row_number() OVER (ORDER BY MSE, personId) AS INTEGER) AS rank,
               personId, predictedPoints, MSE FROM lin WHERE predictedPoints > 10 AND MSE IS NOT NULL)
SELECT * FROM pts WHERE rank <= 10
UNION ALL
SELECT * FROM mse WHERE rank <= 20
"""

_DEDUPED = """
deduped AS (
  SELECT * FROM model_boards
  QUALIFY row_number() OVER (PARTITION BY model, Name, Team, Game_Date
                             ORDER BY Game_Time, Total_PRA DESC, createdAt DESC, Opp) = 1)
"""

DEDUPE_BOARD_SQL = f"""
WITH {_DEDUPED}
SELECT model, Name, Team, Game_Date, Opp, Game_Time, Total_PRA FROM deduped
"""

ORDER_SLATE_SQL = f"""
WITH {_DEDUPED},
day AS (SELECT * FROM deduped WHERE model = 'lstm'
        AND Game_Date = (SELECT max(Game_Date) FROM deduped WHERE model = 'lstm')),
ranked AS (
  SELECT CAST(row_number() OVER (
           ORDER BY CASE WHEN regexp_full_match(Game_Time, '[0-9]{{1,2}}:[0-9]{{2}}')
                         THEN try_strptime('2000-01-01 ' || Game_Time, '%Y-%m-%d %H:%M') END NULLS LAST,
                    Total_PRA DESC, Name) AS INTEGER) AS rank,
         Name, Team, Opp, Game_Time, Total_PRA
  FROM day)
SELECT * FROM ranked WHERE rank <= 15
"""

SEARCH_BOARD_SQL = """
SELECT model, Name, Game_Date, Total_PRA, createdAt FROM model_boards
WHERE Name IS NOT NULL AND contains(lower(Name), lower('an'))
"""

FINALIZE_PROJECTIONS_SQL = """
WITH raw AS (
  SELECT model, Name, Game_Date, createdAt,
         greatest(coalesce(Proj_PTS - 1.5, 0), 0) AS p, greatest(coalesce(Proj_REB - 1.5, 0), 0) AS r,
         greatest(coalesce(Proj_AST - 1.5, 0), 0) AS a
  FROM model_boards),
f AS (
  SELECT model, Name, Game_Date, createdAt, round_even(p * 100, 0) / 100 AS PTS, round_even(r * 100, 0) / 100 AS REB,
         round_even(a * 100, 0) / 100 AS AST, round_even((p + r + a) * 100, 0) / 100 AS PRA
  FROM raw)
SELECT * FROM f WHERE NOT (PTS = 0 AND REB = 0 AND AST = 0)
"""

INSIGHT_LEADERBOARDS_SQL = f"""
WITH {_DEDUPED}, {CURRENT_PREDICTIONS_CTE}, {LINE_EDGES_CTE},
pra AS (
  SELECT row_number() OVER (ORDER BY Total_PRA DESC, Name, Team) AS rank, Name AS name, Total_PRA AS value
  FROM deduped WHERE model = 'lstm' AND Game_Date = (SELECT max(Game_Date) FROM deduped WHERE model = 'lstm')),
soonest AS (
  SELECT row_number() OVER (ORDER BY Date, MSE NULLS LAST, personId) AS rank,
         firstName || ' ' || lastName AS name, predictedPoints AS value
  FROM current WHERE model = 'linear' AND predictedPoints > 10)
SELECT 'pra' AS board, CAST(rank AS INTEGER) AS rank, name, value FROM pra WHERE rank <= 20
UNION ALL SELECT 'soonest', CAST(rank AS INTEGER), name, value FROM soonest WHERE rank <= 20
UNION ALL SELECT 'edges', CAST(row_number() OVER (ORDER BY difference DESC, player, bookmaker) AS INTEGER),
                 player, difference FROM edges
"""
