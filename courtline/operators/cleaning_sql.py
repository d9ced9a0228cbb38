"""Reference SQL (DuckDB dialect) for the cleaning jobs, over views named after
the landed tables.  Tests run these against the same files and compare."""

_RAW_COLUMNS = ("personId", "gameId", "firstName", "lastName", "gameDateTimeEst", "gameType", "gameLabel",
                "gameSubLabel", "playerteamCity", "playerteamName", "opponentteamCity", "opponentteamName", "home",
                "win", "numMinutes", "points", "assists", "reboundsTotal", "fieldGoalsAttempted",
                "fieldGoalsPercentage", "threePointersAttempted", "threePointersPercentage", "freeThrowsAttempted",
                "freeThrowsPercentage", "turnovers", "plusMinusPoints", "recordedAt")
# Number of non-null raw columns: among versions tied on load time and points, the fuller row wins.
FILLED = "(" + " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in _RAW_COLUMNS) + ")"
# The full preference order among versions of one player-game, best first.
VERSION_ORDER = ("recordedAt DESC, points DESC NULLS LAST, " + FILLED + " DESC, "
                 + ", ".join(f"{c} ASC NULLS LAST" for c in _RAW_COLUMNS))

CLEAN_LOG_CTE = """
dated AS (
  SELECT *, CAST(try_strptime(substr(gameDateTimeEst, 1, 10), '%Y-%m-%d') AS DATE) AS gameDate
  FROM player_games),
kept AS (
  SELECT * FROM dated
  WHERE gameDate IS NOT NULL
    AND NOT coalesce(upper(gameType) IN ('PRESEASON', 'ALL-STAR GAME'), false)),
latest AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY personId, gameId
                             ORDER BY {VERSION_ORDER}) = 1),
ratings AS (
  SELECT upper(substr(teamName, 1, 3)) AS code, avg(eOffRating) AS off, avg(eDefRating) AS def,
         avg(eNetRating) AS net, avg(ePace) AS pace, count(*) AS games
  FROM team_games WHERE teamName IS NOT NULL GROUP BY 1),
joined AS (
  SELECT l.*, upper(substr(l.playerteamName, 1, 3)) AS team_code,
         upper(substr(l.opponentteamName, 1, 3)) AS opp_code,
         r.off AS r_off, r.def AS r_def, r.net AS r_net, r.pace AS r_pace
  FROM latest l LEFT JOIN ratings r ON upper(substr(l.opponentteamName, 1, 3)) = r.code),
log AS (
  SELECT * EXCLUDE (r_off, r_def, r_net, r_pace),
         coalesce(r_off, avg(r_off) OVER ()) AS opp_off,
         coalesce(r_def, avg(r_def) OVER ()) AS opp_def,
         coalesce(r_net, avg(r_net) OVER ()) AS opp_net,
         coalesce(r_pace, avg(r_pace) OVER ()) AS opp_pace,
         (r_off IS NULL OR r_def IS NULL OR r_net IS NULL OR r_pace IS NULL) AS imputed
  FROM joined)
""".replace("{VERSION_ORDER}", VERSION_ORDER)

CLEAN_GAME_LOG_SQL = """
SELECT personId, gameId, CAST(try_strptime(substr(gameDateTimeEst, 1, 10), '%Y-%m-%d') AS DATE) AS gameDate,
       gameType, points, recordedAt
FROM player_games
WHERE try_strptime(substr(gameDateTimeEst, 1, 10), '%Y-%m-%d') IS NOT NULL
  AND NOT coalesce(upper(gameType) IN ('PRESEASON', 'ALL-STAR GAME'), false)
"""

LATEST_BOX_SCORES_SQL = """
WITH v AS (SELECT DISTINCT * FROM player_games),
r AS (
  SELECT *, count(*) OVER (PARTITION BY personId, gameId) AS versions,
         row_number() OVER (PARTITION BY personId, gameId
                            ORDER BY {VERSION_ORDER}) AS rn
  FROM v)
SELECT personId, gameId, points, reboundsTotal, assists, numMinutes, recordedAt, versions FROM r WHERE rn = 1
""".replace("{VERSION_ORDER}", VERSION_ORDER)

BUILD_CLEAN_GAME_LOG_SQL = f"""
WITH {CLEAN_LOG_CTE}
SELECT personId, gameId, firstName, lastName, gameDate, gameType, team_code, opp_code, home, numMinutes,
       points, reboundsTotal, assists, fieldGoalsAttempted, opp_off, opp_def, opp_net, opp_pace
FROM log
"""

GAME_TYPE_COUNTS_SQL = """
SELECT gameType, count(*) AS n FROM player_games WHERE gameType IS NOT NULL
GROUP BY gameType ORDER BY n DESC, gameType
"""

TEAM_RATINGS_SQL = """
SELECT upper(substr(teamName, 1, 3)) AS code, avg(eOffRating) AS off, avg(eDefRating) AS def,
       avg(eNetRating) AS net, avg(ePace) AS pace, count(*) AS games
FROM team_games WHERE teamName IS NOT NULL GROUP BY 1
"""

ATTACH_OPPONENT_RATINGS_SQL = f"""
WITH {CLEAN_LOG_CTE}
SELECT personId, gameId, opp_off, opp_def, opp_net, opp_pace, imputed FROM log
"""

ATTACH_SEASON_RATINGS_SQL = f"""
WITH {CLEAN_LOG_CTE},
season AS (
  SELECT upper(substr(teamName, 1, 3)) AS code, avg(eOffRating) AS off, avg(eDefRating) AS def,
         avg(eNetRating) AS net, avg(ePace) AS pace
  FROM team_games
  WHERE teamName IS NOT NULL
    AND CAST(try_strptime(substr(gameDate, 1, 10), '%Y-%m-%d') AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2026-07-31'
  GROUP BY 1)
SELECT l.personId, l.gameId, s.off, s.def, s.net, s.pace
FROM latest l LEFT JOIN season s
  ON upper(substr(l.opponentteamName, 1, 3)) = s.code
 AND l.gameDate BETWEEN DATE '2025-10-01' AND DATE '2026-07-31'
"""

COVERAGE_REPORT_SQL = f"""
WITH {CLEAN_LOG_CTE},
raw AS (
  SELECT count(*) AS raw_rows, count(*) FILTER (WHERE gameDate IS NULL) AS bad_date,
         count(*) FILTER (WHERE gameDate IS NOT NULL
                          AND coalesce(upper(gameType) IN ('PRESEASON', 'ALL-STAR GAME'), false)) AS excluded_type
  FROM dated),
clean AS (
  SELECT count(*) AS clean_rows, count(*) FILTER (WHERE playerteamName IS NULL) AS null_team,
         count(*) FILTER (WHERE opp_code IS NULL OR opp_code NOT IN (SELECT code FROM ratings)) AS imputed_rating
  FROM log)
SELECT 'raw_rows' AS measure, raw_rows AS n FROM raw
UNION ALL SELECT 'bad_date', bad_date FROM raw
UNION ALL SELECT 'excluded_type', excluded_type FROM raw
UNION ALL SELECT 'superseded', raw_rows - bad_date - excluded_type - clean_rows FROM raw, clean
UNION ALL SELECT 'clean_rows', clean_rows FROM clean
UNION ALL SELECT 'null_team', null_team FROM clean
UNION ALL SELECT 'imputed_rating', imputed_rating FROM clean
"""

RESOLVE_TEAM_NAMES_SQL = """
WITH names AS (
  SELECT teamId, fullName, lower(trim(a)) AS alias
  FROM (SELECT teamId, fullName, unnest(list_concat(aliases, [fullName, city])) AS a FROM teams)),
aliases AS (SELECT alias, min(teamId) AS teamId, arg_min(fullName, teamId) AS fullName FROM names GROUP BY alias),
pairs AS (
  SELECT DISTINCT playerteamCity, playerteamName FROM player_games
  WHERE playerteamCity IS NOT NULL AND playerteamName IS NOT NULL)
SELECT p.playerteamCity, p.playerteamName, coalesce(a1.teamId, a2.teamId) AS teamId,
       CASE WHEN a1.teamId IS NOT NULL THEN a1.fullName ELSE a2.fullName END AS fullName
FROM pairs p
LEFT JOIN aliases a1 ON lower(trim(p.playerteamName)) = a1.alias
LEFT JOIN aliases a2 ON lower(trim(trim(p.playerteamCity) || ' ' || trim(p.playerteamName))) = a2.alias
"""

ACTIVE_PLAYER_HISTORY_SQL = """
WITH ids AS (
  SELECT DISTINCT personId FROM player_games
  WHERE personId IS NOT NULL
    AND CAST(try_strptime(substr(gameDateTimeEst, 1, 10), '%Y-%m-%d') AS DATE) >= DATE '2025-10-01')
SELECT personId, gameId, recordedAt FROM player_games WHERE personId IN (SELECT personId FROM ids)
"""

ACTIVE_FROM_INDEX_SQL = """
SELECT personId, firstName, lastName FROM players
WHERE lower(trim(coalesce(yearMax, ''))) IN ('', 'active')
   OR coalesce(TRY_CAST(lower(trim(coalesce(yearMax, ''))) AS INTEGER) >= 2026, false)
"""

TAG_RECENT_SEASONS_SQL = """
WITH d AS (
  SELECT personId, gameId, CAST(try_strptime(substr(gameDateTimeEst, 1, 10), '%Y-%m-%d') AS DATE) AS gd
  FROM player_games),
s AS (SELECT personId, gameId, CAST(year(gd) + CASE WHEN month(gd) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS season
      FROM d WHERE gd IS NOT NULL)
SELECT * FROM s WHERE season BETWEEN 2024 AND 2026
"""

NORMALIZE_EVENT_TIMES_SQL = r"""
WITH parsed AS (
  SELECT personId, gameId, recordedAt,
         CASE WHEN regexp_full_match(gameDateTimeEst, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d')
              THEN timezone('UTC', try_cast(gameDateTimeEst AS TIMESTAMPTZ))
              WHEN regexp_full_match(gameDateTimeEst, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
              THEN try_cast(gameDateTimeEst AS TIMESTAMP)
              WHEN regexp_full_match(gameDateTimeEst, '\d\d/\d\d/\d{4} \d\d:\d\d')
              THEN try_strptime(gameDateTimeEst, '%m/%d/%Y %H:%M') END AS event_time
  FROM player_games)
SELECT * FROM parsed WHERE event_time IS NOT NULL
"""

ACTIVE_IDS_SQL = f"""
WITH starts AS (SELECT unnest([DATE '2025-10-01', DATE '2026-10-01']) AS season_start),
dated AS (
  SELECT personId, CAST(try_strptime(substr(gameDateTimeEst, 1, 10), '%Y-%m-%d') AS DATE) AS gd FROM player_games),
played AS (SELECT DISTINCT season_start, personId, 'games' AS source FROM starts JOIN dated ON gd >= season_start)
FROM played
UNION ALL
SELECT season_start, personId, 'roster' FROM starts, (SELECT DISTINCT personId FROM ({ACTIVE_FROM_INDEX_SQL}))
WHERE season_start NOT IN (SELECT season_start FROM played)
"""
