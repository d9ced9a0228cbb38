"""Reference SQL (DuckDB dialect) for the feature jobs, over the landed tables."""

from courtline.operators.cleaning_sql import CLEAN_LOG_CTE
from courtline.operators.markets_sql import OUTCOMES_CTE

# Each lower-cased player's first points line, as first_points_line computes it.
_ODDS_LINES = f"""{OUTCOMES_CTE},
fl AS (
  SELECT lower(coalesce(description, name)) AS player_key,
         arg_min(line, (fetchedAt, payloadId, bm_pos, mk_pos, pos)) AS line
  FROM outcomes
  WHERE contains(market, 'player_points') AND line IS NOT NULL AND coalesce(description, name) IS NOT NULL
  GROUP BY 1)"""

_LAGS = [("points", "points"), ("reboundsTotal", "rebounds"), ("assists", "assists"),
         ("numMinutes", "minutes"), ("fieldGoalsAttempted", "fga")]
_LAG_COLS = [f"{short}_{k}" for _, short in _LAGS for k in (1, 2, 3)]
_LAG_EXPRS = ",\n         ".join(f"lag({src}, {k}) OVER w AS {short}_{k}" for src, short in _LAGS for k in (1, 2, 3))
_CONTEXT = ["home", "opp_off", "opp_def", "opp_net", "opp_pace"]
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in ["target", *_LAG_COLS, *_CONTEXT])
_SEQ = ["points", "reboundsTotal", "assists", "numMinutes", "fieldGoalsAttempted", "opp_off", "opp_def",
        "opp_pace", "CAST(home AS DOUBLE)"]

TARGET_DATE_SQL = f"WITH {CLEAN_LOG_CTE} SELECT CAST(max(gameDate) + INTERVAL 1 DAY AS DATE) AS target FROM log"

TRAINING_HORIZON_SQL = f"""
WITH {CLEAN_LOG_CTE}
SELECT personId, gameId, gameDate FROM log
WHERE gameDate >= CAST((SELECT max(gameDate) FROM log) - INTERVAL 60 MONTH AS DATE)
"""

RECENTLY_ACTIVE_PLAYERS_SQL = f"""
WITH {CLEAN_LOG_CTE},
p AS (SELECT personId, max(gameDate) AS last_game FROM log GROUP BY personId)
SELECT personId, last_game FROM p
WHERE last_game >= CAST((SELECT max(last_game) FROM p) - INTERVAL 30 DAY AS DATE)
"""

ELIGIBLE_PLAYERS_SQL = f"""
WITH {CLEAN_LOG_CTE},
r AS (SELECT personId, numMinutes,
             row_number() OVER (PARTITION BY personId ORDER BY gameDate DESC, gameId DESC) AS rn,
             count(*) OVER (PARTITION BY personId) AS games
      FROM log),
a AS (SELECT personId, any_value(games) AS games, avg(numMinutes) FILTER (WHERE rn <= 10) AS last10_minutes
      FROM r GROUP BY personId)
SELECT * FROM a WHERE games >= 10 AND NOT coalesce(last10_minutes < 5, false)
"""

LATEST_TEAM_SQL = f"""
WITH {CLEAN_LOG_CTE},
t AS (SELECT personId, arg_max(playerteamName, (gameDate, gameId)) FILTER (WHERE playerteamName IS NOT NULL) AS team,
             arg_max(firstName || ' ' || lastName, (gameDate, gameId)) AS name
      FROM log GROUP BY personId)
SELECT personId, team, name FROM t
"""

LAG_FEATURES_SQL = f"""
WITH {CLEAN_LOG_CTE},
f AS (
  SELECT personId, gameId, points AS target,
         {_LAG_EXPRS},
         CAST(home AS INTEGER) AS home, opp_off, opp_def, opp_net, opp_pace
  FROM log WINDOW w AS (PARTITION BY personId ORDER BY gameDate, gameId))
SELECT personId, gameId, target, {", ".join(_LAG_COLS)}, {", ".join(_CONTEXT)} FROM f WHERE {_NOT_NULL}
"""

_ROLL = [("points", "avg_points"), ("reboundsTotal", "avg_rebounds"), ("assists", "avg_assists"),
         ("numMinutes", "avg_minutes"), ("fieldGoalsAttempted", "avg_fga")]
ROLLING_MEANS_SQL = f"""
WITH {CLEAN_LOG_CTE},
f AS (
  SELECT personId, gameId,
         {", ".join(f"avg({s}) OVER w AS {o}, count({s}) OVER w AS n_{o}" for s, o in _ROLL)}
  FROM log WINDOW w AS (PARTITION BY personId ORDER BY gameDate, gameId ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT personId, gameId, {", ".join(o for _, o in _ROLL)} FROM f
WHERE {" AND ".join(f"n_{o} = 5" for _, o in _ROLL)}
"""

_TRAIN_ROWS = f"""
horizon AS (
  SELECT * FROM log WHERE gameDate >= CAST((SELECT max(gameDate) FROM log) - INTERVAL 60 MONTH AS DATE)
    AND {" AND ".join(f"{c} IS NOT NULL" for c in ["points", "reboundsTotal", "assists", "numMinutes",
                                                      "fieldGoalsAttempted", "opp_off", "opp_def", "opp_pace",
                                                      "home"])}),
seqs AS (
  SELECT personId, gameId, gameDate,
         list([{", ".join(_SEQ)}]) OVER (PARTITION BY personId ORDER BY gameDate, gameId
                                       ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS seq,
         points AS y_pts, reboundsTotal AS y_reb, assists AS y_ast
  FROM horizon),
samples AS (SELECT * FROM seqs WHERE len(seq) = 10),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY personId, gameDate, gameId) - 1 AS pos, count(*) OVER () AS total
  FROM samples)
"""

TRAINING_SEQUENCES_SQL = f"""
WITH {CLEAN_LOG_CTE}, {_TRAIN_ROWS}
SELECT personId, gameId, seq, y_pts, y_reb, y_ast FROM samples
"""

POSITIONAL_SPLIT_SQL = f"""
WITH {CLEAN_LOG_CTE}, {_TRAIN_ROWS}
SELECT personId, gameId, pos < floor(0.8 * total) AS is_train FROM ordered
"""

BASELINE_HOLDOUT_ERROR_SQL = f"""
WITH {CLEAN_LOG_CTE}, {_TRAIN_ROWS},
test AS (SELECT * FROM ordered WHERE NOT (pos < floor(0.8 * total))),
se AS (
  SELECT (y_pts - list_avg([s[1] for s in seq])) ** 2 AS pts,
         (y_reb - list_avg([s[2] for s in seq])) ** 2 AS reb,
         (y_ast - list_avg([s[3] for s in seq])) ** 2 AS ast
  FROM test),
m AS (SELECT avg(pts) AS pts, avg(reb) AS reb, avg(ast) AS ast, count(*) AS n FROM se)
SELECT 'pts' AS target, pts AS mse, n FROM m
UNION ALL SELECT 'reb', reb, n FROM m
UNION ALL SELECT 'ast', ast, n FROM m
UNION ALL SELECT 'all', (pts + reb + ast) / 3, n FROM m
"""

LATEST_SEQUENCE_SQL = f"""
WITH {CLEAN_LOG_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY personId ORDER BY gameDate DESC, gameId DESC) AS rn,
             count(*) OVER (PARTITION BY personId) AS games FROM log),
el AS (SELECT personId FROM r GROUP BY personId
       HAVING any_value(games) >= 10 AND NOT coalesce(avg(numMinutes) FILTER (WHERE rn <= 10) < 5, false)),
s AS (SELECT personId, list([{", ".join(_SEQ)}] ORDER BY rn DESC) AS seq
      FROM r WHERE rn <= 10 AND personId IN (SELECT personId FROM el) GROUP BY personId)
SELECT personId, seq,
       list_bool_and([list_bool_and([x IS NOT NULL for x in step]) for step in seq]) AS complete
FROM s
"""

OPPONENT_FORM_SQL = f"""
WITH {CLEAN_LOG_CTE},
r AS (SELECT opp_code, opp_pace, opp_def, opp_off,
             row_number() OVER (PARTITION BY opp_code ORDER BY gameDate DESC, gameId DESC, personId DESC) AS rn
      FROM log WHERE opp_code IS NOT NULL)
SELECT opp_code, avg(opp_pace) AS pace, avg(opp_def) AS def, avg(opp_off) AS off FROM r WHERE rn <= 10
GROUP BY opp_code
"""

PLAYER_ROLES_SQL = f"""
WITH {CLEAN_LOG_CTE},
m AS (SELECT personId, avg(reboundsTotal) AS reb, avg(assists) AS ast FROM log GROUP BY personId),
r AS (SELECT personId, CASE WHEN reb IS NULL THEN 'F' WHEN reb > 6.5 THEN 'C' WHEN ast > 4.5 THEN 'G' ELSE 'F' END AS role
      FROM m)
SELECT personId, role, CAST(role = 'C' AS INTEGER) AS role_C, CAST(role = 'F' AS INTEGER) AS role_F,
       CAST(role = 'G' AS INTEGER) AS role_G FROM r
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {CLEAN_LOG_CTE},
f AS (
  SELECT personId, gameId, gameDate, points AS target,
         {_LAG_EXPRS},
         home, opp_off, opp_def, opp_net, opp_pace
  FROM log WINDOW w AS (PARTITION BY personId ORDER BY gameDate, gameId)),
k AS (SELECT * FROM f WHERE {_NOT_NULL}),
n AS (SELECT personId, gameId, row_number() OVER (PARTITION BY personId ORDER BY gameDate, gameId) AS i,
             count(*) OVER (PARTITION BY personId) AS n FROM k),
t AS (SELECT *, n - CAST(ceil(n * 0.2) AS BIGINT) AS t FROM n WHERE n >= 5)
SELECT personId, gameId, i > t AS is_test,
       CASE WHEN i > t THEN NULL WHEN t = 1 THEN 1.0 ELSE 0.3 + 0.7 * (i - 1) / (t - 1) END AS weight
FROM t
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {CLEAN_LOG_CTE}, {_TRAIN_ROWS},
train AS (SELECT seq FROM ordered WHERE pos < floor(0.8 * total)),
steps AS (SELECT unnest(seq) AS v FROM train),
vals AS (SELECT i - 1 AS position, v[i] AS x FROM steps, range(1, 10) t(i))
SELECT CAST(position AS INTEGER) AS position,
       (['points', 'reboundsTotal', 'assists', 'numMinutes', 'fieldGoalsAttempted', 'opp_off', 'opp_def',
         'opp_pace', 'home'])[position + 1] AS feature,
       avg(x) AS mean, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM vals GROUP BY position
"""

LABEL_OVER_UNDER_SQL = f"""
WITH {CLEAN_LOG_CTE},
f AS (
  SELECT personId, gameId, firstName, lastName, points AS target, {_LAG_EXPRS},
         CAST(home AS INTEGER) AS home, opp_off, opp_def, opp_net, opp_pace
  FROM log WINDOW w AS (PARTITION BY personId ORDER BY gameDate, gameId)),
k AS (SELECT * FROM f WHERE {_NOT_NULL}),
{_ODDS_LINES},
j AS (SELECT k.personId, k.gameId, k.target, fl.line, count(*) OVER (PARTITION BY k.personId) AS n
      FROM k JOIN fl ON lower(k.firstName || ' ' || k.lastName) = fl.player_key)
SELECT personId, gameId, line, CAST(target > line AS INTEGER) AS label FROM j WHERE n >= 10
"""

SEASON_PLAYER_STATS_SQL = f"""
WITH {CLEAN_LOG_CTE},
r AS (
  SELECT personId, gameId, coalesce(home, -1) AS side, year(gameDate) + CAST(month(gameDate) >= 7 AS INTEGER) AS season,
         coalesce(numMinutes, 0) AS minutes, coalesce(points, 0) AS points, coalesce(turnovers, 0) AS tov,
         coalesce(fieldGoalsAttempted, 0) AS fga, coalesce(freeThrowsAttempted, 0) AS fta
  FROM log),
sides AS (SELECT gameId, side, sum(minutes) AS m, sum(fga + 0.44 * fta) AS tsa, sum(tov) AS tov FROM r GROUP BY ALL),
s AS (
  SELECT personId, season, count(*) FILTER (minutes > 0) AS games, sum(r.minutes) AS minutes, sum(points) AS points,
         sum(fga) AS fga, sum(fta) AS fta, sum(r.tov) AS tov, sum(sides.m) AS t_m, sum(sides.tsa + sides.tov) AS t_used
  FROM r JOIN sides USING (gameId, side) GROUP BY personId, season)
SELECT personId, CAST(season AS INTEGER) AS season, games, minutes, points, fga, fta, tov,
       points / nullif(2 * (fga + 0.44 * fta), 0) AS ts_pct,
       100 * tov / nullif(fga + 0.44 * fta + tov, 0) AS tov_pct,
       100 * (fga + 0.44 * fta + tov) * t_m / 5 / nullif(minutes * t_used, 0) AS usg_pct
FROM s
"""

PLAYER_SPLITS_SQL = f"""
WITH {CLEAN_LOG_CTE},
r AS (
  SELECT *, row_number() OVER (PARTITION BY personId ORDER BY gameDate DESC, gameId DESC) AS place
  FROM log WHERE numMinutes > 0),
s AS (
  SELECT 'career' AS split, 'all' AS value, * FROM r
  UNION ALL SELECT 'last10', 'all', * FROM r WHERE place <= 10
  UNION ALL SELECT 'season', CAST(year(gameDate) + CAST(month(gameDate) >= 7 AS INTEGER) AS VARCHAR), * FROM r
  UNION ALL SELECT 'venue', CASE home WHEN 1 THEN 'home' WHEN 0 THEN 'away' END, * FROM r
  UNION ALL SELECT 'opponent', opponentteamName, * FROM r)
SELECT personId, split, value, count(*) AS games, avg(numMinutes) AS minutes, avg(points) AS points,
       avg(reboundsTotal) AS rebounds, avg(assists) AS assists
FROM s WHERE value IS NOT NULL GROUP BY personId, split, value
"""

TEAMMATE_ABSENCE_EFFECT_SQL = f"""
WITH {CLEAN_LOG_CTE},
r AS (
  SELECT CAST(year(gameDate) + CAST(month(gameDate) >= 7 AS INTEGER) AS INTEGER) AS season, playerteamName AS team,
         gameId, personId, points
  FROM log WHERE numMinutes > 0 AND playerteamName IS NOT NULL),
pairs AS (
  SELECT DISTINCT a.season, a.team, a.personId, b.personId AS mateId
  FROM r a JOIN r b USING (season, team, gameId) WHERE a.personId <> b.personId),
games AS (
  SELECT p.*, r.points, m.gameId IS NOT NULL AS present
  FROM pairs p JOIN r USING (season, team, personId)
  LEFT JOIN r m ON m.season = p.season AND m.team = p.team AND m.gameId = r.gameId AND m.personId = p.mateId),
means AS (
  SELECT season, team, personId, mateId, count(*) FILTER (present) AS games_with,
         count(*) FILTER (NOT present) AS games_without, avg(points) FILTER (present) AS points_with,
         avg(points) FILTER (NOT present) AS points_without
  FROM games GROUP BY ALL)
SELECT *, points_without - points_with AS difference FROM means
"""
