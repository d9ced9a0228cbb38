"""Reference SQL (DuckDB dialect) for the schedule, roster and injury jobs."""

from courtline.operators.cleaning_sql import CLEAN_LOG_CTE

SCHEDULE_SIDES_SQL = """
SELECT scheduleId, 0 AS home, awayTeamName AS team, homeTeamName AS opponent FROM league_schedule
UNION ALL
SELECT scheduleId, 1 AS home, homeTeamName AS team, awayTeamName AS opponent FROM league_schedule
"""

_LOCAL = """
local AS (
  SELECT scheduleId, homeTeamName, awayTeamName,
         (try_strptime(trim(gameDateUtc), '%d/%m/%Y %H:%M') AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York'
           AS tipoff_et
  FROM league_schedule)
"""

LOCALIZE_SCHEDULE_SQL = f"""
WITH {_LOCAL}
SELECT scheduleId, tipoff_et, strftime(tipoff_et, '%H:%M') AS game_time, homeTeamName AS home, awayTeamName AS away
FROM local WHERE tipoff_et IS NOT NULL AND CAST(tipoff_et AS DATE) = DATE '2026-03-09'
"""

_ALIASES = """
names AS (
  SELECT teamId, nickname, lower(trim(a)) AS alias
  FROM (SELECT teamId, nickname, unnest(list_concat(aliases, [fullName, city])) AS a FROM teams)),
aliases AS (SELECT alias, arg_min(nickname, teamId) AS nickname FROM names GROUP BY alias)
"""

_ROSTER = f"""
{CLEAN_LOG_CTE}, {_LOCAL}, {_ALIASES},
target AS (SELECT CAST(max(gameDate) + INTERVAL 1 DAY AS DATE) AS d FROM log),
slate AS (SELECT * FROM local WHERE tipoff_et IS NOT NULL AND CAST(tipoff_et AS DATE) = (SELECT d FROM target)),
sides AS (
  SELECT scheduleId, 0 AS home, awayTeamName AS team, homeTeamName AS opponent, strftime(tipoff_et, '%H:%M') AS game_time FROM slate
  UNION ALL
  SELECT scheduleId, 1, homeTeamName, awayTeamName, strftime(tipoff_et, '%H:%M') FROM slate),
named AS (
  SELECT s.*, coalesce(a1.nickname, split_part(trim(s.team), ' ', -1)) AS team_nick,
         coalesce(a2.nickname, split_part(trim(s.opponent), ' ', -1)) AS opp_nick
  FROM sides s LEFT JOIN aliases a1 ON lower(trim(s.team)) = a1.alias
  LEFT JOIN aliases a2 ON lower(trim(s.opponent)) = a2.alias),
p AS (SELECT personId, max(gameDate) AS last_game FROM log GROUP BY personId),
active AS (SELECT personId FROM p WHERE last_game >= CAST((SELECT max(last_game) FROM p) - INTERVAL 30 DAY AS DATE)),
r AS (SELECT personId, numMinutes,
             row_number() OVER (PARTITION BY personId ORDER BY gameDate DESC, gameId DESC) AS rn,
             count(*) OVER (PARTITION BY personId) AS games FROM log),
el AS (SELECT personId FROM r GROUP BY personId
       HAVING any_value(games) >= 10 AND NOT coalesce(avg(numMinutes) FILTER (WHERE rn <= 10) < 5, false)),
lt AS (SELECT personId, arg_max(playerteamName, (gameDate, gameId)) FILTER (WHERE playerteamName IS NOT NULL) AS team,
              arg_max(firstName || ' ' || lastName, (gameDate, gameId)) AS name
       FROM log GROUP BY personId),
roster AS (
  SELECT lt.personId, n.team_nick AS team, n.opp_nick AS opponent, n.home, n.game_time, lt.name
  FROM lt JOIN named n ON lt.team = n.team_nick
  WHERE lt.personId IN (SELECT personId FROM active) AND lt.personId IN (SELECT personId FROM el))
"""

SLATE_ROSTER_SQL = f"WITH {_ROSTER} SELECT personId, team, opponent, home, game_time FROM roster"

BASELINE_PROJECTION_BOARD_SQL = f"""
WITH {_ROSTER},
last10 AS (SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY personId ORDER BY gameDate DESC, gameId DESC) <= 10),
means AS (SELECT personId, greatest(coalesce(avg(points), 0), 0) AS p, greatest(coalesce(avg(reboundsTotal), 0), 0) AS rb,
                 greatest(coalesce(avg(assists), 0), 0) AS a FROM last10 GROUP BY personId),
b AS (
  SELECT ro.personId, ro.name AS Name, ro.team AS Team, ro.opponent AS Opp, (SELECT d FROM target) AS Game_Date,
         ro.game_time AS Game_Time,
         round_even(m.p * 100, 0) / 100 AS Proj_PTS, round_even(m.rb * 100, 0) / 100 AS Proj_REB,
         round_even(m.a * 100, 0) / 100 AS Proj_AST, round_even((m.p + m.rb + m.a) * 100, 0) / 100 AS Total_PRA
  FROM roster ro JOIN means m USING (personId))
SELECT * FROM b WHERE NOT (Proj_PTS = 0 AND Proj_REB = 0 AND Proj_AST = 0)
"""

NORMALIZE_INJURIES_SQL = """
WITH r AS (
  SELECT trim(playerName) AS n, currentStatus, CAST(try_strptime(gameDate, '%m/%d/%Y') AS DATE) AS game_date
  FROM injury_reports WHERE playerName IS NOT NULL AND currentStatus IS NOT NULL)
SELECT DISTINCT
  CASE WHEN len(string_split(n, ',')) = 2
       THEN trim(string_split(n, ',')[2]) || ' ' || trim(string_split(n, ',')[1]) ELSE n END AS name,
  game_date, currentStatus,
  CASE WHEN currentStatus = 'Out' THEN 'out' WHEN currentStatus IN ('Questionable', 'Doubtful') THEN 'doubtful' END
    AS status_group
FROM r
"""

DROP_RULED_OUT_SQL = f"""
WITH inj AS ({NORMALIZE_INJURIES_SQL}),
out_names AS (SELECT DISTINCT name FROM inj WHERE currentStatus = 'Out')
SELECT model, Name, Team, Opp, Game_Date, Proj_PTS, createdAt FROM model_boards
WHERE Name IS NULL OR Name NOT IN (SELECT name FROM out_names)
"""

_ALL_SIDES = f"""
{_LOCAL}, {_ALIASES},
sides_all AS (
  SELECT scheduleId, 0 AS home, awayTeamName AS team, homeTeamName AS opponent, tipoff_et FROM local
  WHERE tipoff_et IS NOT NULL
  UNION ALL
  SELECT scheduleId, 1, homeTeamName, awayTeamName, tipoff_et FROM local WHERE tipoff_et IS NOT NULL),
named_all AS (
  SELECT s.*, CAST(s.tipoff_et AS DATE) AS game_date,
         coalesce(a1.nickname, split_part(trim(s.team), ' ', -1)) AS team_nick,
         coalesce(a2.nickname, split_part(trim(s.opponent), ' ', -1)) AS opp_nick
  FROM sides_all s LEFT JOIN aliases a1 ON lower(trim(s.team)) = a1.alias
  LEFT JOIN aliases a2 ON lower(trim(s.opponent)) = a2.alias)
"""

_NEXT_GAME = f"""
{CLEAN_LOG_CTE}, {_ALL_SIDES},
as_of AS (SELECT CAST(max(gameDate) + INTERVAL 1 DAY AS DATE) AS d FROM log),
last_team AS (SELECT personId, arg_max(playerteamName, (gameDate, gameId)) AS team FROM log GROUP BY personId),
per_team AS (
  SELECT * FROM named_all WHERE game_date >= (SELECT d FROM as_of)
  QUALIFY row_number() OVER (PARTITION BY team_nick ORDER BY tipoff_et, scheduleId) = 1),
next_game AS (
  SELECT t.personId, t.team, p.scheduleId, p.game_date, p.opp_nick AS opponent, p.home
  FROM last_team t JOIN per_team p ON t.team = p.team_nick),
newest_vs AS (
  SELECT opponentteamName, opp_off, opp_def, opp_net, opp_pace FROM log WHERE opponentteamName IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY opponentteamName
                             ORDER BY gameDate DESC, gameId DESC, personId DESC) = 1),
context AS (
  SELECT g.personId, g.opponent, g.home, coalesce(n.opp_off, 0) AS opp_off, coalesce(n.opp_def, 0) AS opp_def,
         coalesce(n.opp_net, 0) AS opp_net, coalesce(n.opp_pace, 0) AS opp_pace
  FROM next_game g JOIN newest_vs n ON g.opponent = n.opponentteamName)
"""

NEXT_GAME_SQL = f"WITH {_NEXT_GAME} SELECT * FROM next_game"

NEXT_OPPONENT_CONTEXT_SQL = f"WITH {_NEXT_GAME} SELECT * FROM context"

_VEC = [("points", "points"), ("reboundsTotal", "rebounds"), ("assists", "assists"), ("numMinutes", "minutes"),
        ("fieldGoalsAttempted", "fga")]
NEXT_GAME_VECTOR_SQL = f"""
WITH {_NEXT_GAME},
r AS (SELECT *, row_number() OVER (PARTITION BY personId ORDER BY gameDate DESC, gameId DESC) AS rn,
             count(*) OVER (PARTITION BY personId) AS cnt FROM log),
v AS (SELECT personId,
             {", ".join(f"max(coalesce({s}, 0)) FILTER (WHERE rn = {k}) AS {o}_{k}" for s, o in _VEC for k in (1, 2, 3))}
      FROM r WHERE cnt >= 3 AND rn <= 3 GROUP BY personId)
SELECT v.*, CAST(c.home AS INTEGER) AS home, c.opp_off, c.opp_def, c.opp_net, c.opp_pace
FROM v JOIN context c USING (personId)
"""

SLATE_ROSTER_CONTAINS_SQL = f"""
WITH {_ROSTER},
sides_word AS (
  SELECT split_part(trim(team), ' ', -1) AS side, split_part(trim(opponent), ' ', -1) AS opponent, home FROM sides),
past AS (SELECT DISTINCT personId, playerteamName AS past_team FROM log
         WHERE playerteamName IS NOT NULL AND personId IN (SELECT personId FROM active))
SELECT p.personId, p.past_team, s.side, s.opponent, s.home
FROM past p JOIN sides_word s ON contains(lower(p.past_team), lower(s.side))
"""

MATCHUP_FEATURES_SQL = f"""
WITH {_ROSTER},
f AS (
  SELECT personId, gameId, gameDate,
         avg(points) OVER w AS avg_points, count(points) OVER w AS n1,
         avg(reboundsTotal) OVER w AS avg_rebounds, count(reboundsTotal) OVER w AS n2,
         avg(assists) OVER w AS avg_assists, count(assists) OVER w AS n3,
         avg(numMinutes) OVER w AS avg_minutes, count(numMinutes) OVER w AS n4,
         avg(fieldGoalsAttempted) OVER w AS avg_fga, count(fieldGoalsAttempted) OVER w AS n5
  FROM log WINDOW w AS (PARTITION BY personId ORDER BY gameDate, gameId ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
newest AS (
  SELECT * FROM f WHERE n1 = 5 AND n2 = 5 AND n3 = 5 AND n4 = 5 AND n5 = 5
  QUALIFY row_number() OVER (PARTITION BY personId ORDER BY gameDate DESC, gameId DESC) = 1),
m AS (SELECT personId, avg(reboundsTotal) AS reb, avg(assists) AS ast FROM log GROUP BY personId),
roles AS (SELECT personId, CASE WHEN reb IS NULL THEN 'F' WHEN reb > 6.5 THEN 'C' WHEN ast > 4.5 THEN 'G' ELSE 'F' END
                 AS role FROM m),
fr AS (SELECT opp_code, opp_pace, opp_def, opp_off,
              row_number() OVER (PARTITION BY opp_code ORDER BY gameDate DESC, gameId DESC, personId DESC) AS rn
       FROM log WHERE opp_code IS NOT NULL),
form AS (SELECT opp_code, avg(opp_pace) AS pace, avg(opp_def) AS def, avg(opp_off) AS off FROM fr WHERE rn <= 10
         GROUP BY opp_code)
SELECT r.personId, r.opponent, n.avg_points, n.avg_rebounds, n.avg_assists, n.avg_minutes, n.avg_fga,
       CAST(ro.role = 'C' AS INTEGER) AS role_C, CAST(ro.role = 'F' AS INTEGER) AS role_F,
       CAST(ro.role = 'G' AS INTEGER) AS role_G, CAST(r.home AS INTEGER) AS home,
       coalesce(fo.off, 112.0) AS opp_off, coalesce(fo.def, 112.0) AS opp_def,
       coalesce(fo.off, 112.0) - coalesce(fo.def, 112.0) AS opp_net, coalesce(fo.pace, 100.0) AS opp_pace
FROM roster r JOIN newest n USING (personId) LEFT JOIN roles ro USING (personId)
LEFT JOIN form fo ON upper(substr(r.opponent, 1, 3)) = fo.opp_code
"""

LIVE_SLATE_SQL = """
SELECT scoreboardId, coalesce(a.nickname, 'Unknown') AS away, coalesce(h.nickname, 'Unknown') AS home,
       statusText AS game_time
FROM scoreboard_games g LEFT JOIN teams a ON a.teamId = g.visitorTeamId LEFT JOIN teams h ON h.teamId = g.homeTeamId
WHERE gameDate = '2026-03-09'
"""
