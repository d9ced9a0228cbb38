"""Reference SQL (DuckDB dialect) for the odds, prop-line and edge jobs."""

# Declared shape of one odds document, for DuckDB's from_json.
_DOC = ('{"id":"VARCHAR","commence_time":"VARCHAR","home_team":"VARCHAR","away_team":"VARCHAR",'
        '"bookmakers":[{"key":"VARCHAR","title":"VARCHAR","markets":[{"key":"VARCHAR","outcomes":'
        '[{"name":"VARCHAR","description":"VARCHAR","price":"INTEGER","point":"DOUBLE"}]}]}]}')

OUTCOMES_CTE = f"""
parsed AS (
  SELECT payloadId, eventId, fetchedAt, from_json(body, '{_DOC}') AS doc
  FROM odds_payloads WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
bm AS (SELECT p.*, b AS bm_pos, doc.bookmakers[b + 1] AS bk
       FROM parsed p, range(len(coalesce(p.doc.bookmakers, []))) t(b)),
mk AS (SELECT x.*, m AS mk_pos, bk.markets[m + 1] AS mkt FROM bm x, range(len(coalesce(x.bk.markets, []))) t(m)),
oc AS (SELECT y.*, o AS pos, mkt.outcomes[o + 1] AS out FROM mk y, range(len(coalesce(y.mkt.outcomes, []))) t(o)),
outcomes AS (
  SELECT payloadId, eventId, fetchedAt, CAST(bm_pos AS INTEGER) AS bm_pos, CAST(mk_pos AS INTEGER) AS mk_pos,
         CAST(pos AS INTEGER) AS pos, doc.id AS event_id, doc.home_team || ' vs ' || doc.away_team AS game,
         TRY_CAST(doc.commence_time AS TIMESTAMPTZ) AS commence_time, bk.title AS bookmaker, mkt.key AS market,
         replace(mkt.key, 'player_', '') AS stat, out.name AS name, out.description AS description,
         out.point AS line, out.price AS price
  FROM oc WHERE doc.id IS NOT NULL)
"""

_LATEST = """
latest AS (SELECT eventId, arg_max(payloadId, (fetchedAt, payloadId)) AS payloadId FROM odds_payloads GROUP BY eventId)
"""

FLATTEN_ODDS_SQL = f"""
WITH {OUTCOMES_CTE}
SELECT payloadId, bm_pos, mk_pos, pos, event_id, game, commence_time, bookmaker, stat,
       CASE WHEN name IN ('Over', 'Under') THEN name END AS side, coalesce(description, name) AS player, line, price
FROM outcomes WHERE coalesce(description, name) IS NOT NULL
"""

PIVOT_PROPS_SQL = f"""
WITH {OUTCOMES_CTE}, {_LATEST},
flat AS (
  SELECT o.*, coalesce(description, name) AS player,
         CASE WHEN name IN ('Over', 'Under') THEN name END AS side,
         row_number() OVER (PARTITION BY event_id, bookmaker, stat, coalesce(description, name)
                            ORDER BY bm_pos, mk_pos, pos) AS first_rn,
         row_number() OVER (PARTITION BY event_id, bookmaker, stat, coalesce(description, name),
                            CASE WHEN name IN ('Over', 'Under') THEN name END
                            ORDER BY bm_pos DESC, mk_pos DESC, pos DESC) AS last_rn
  FROM outcomes o
  WHERE payloadId IN (SELECT payloadId FROM latest) AND coalesce(description, name) IS NOT NULL)
SELECT event_id, bookmaker, stat, player,
       max(commence_time) FILTER (WHERE first_rn = 1) AS commence_time,
       max(line) FILTER (WHERE first_rn = 1) AS line,
       max(price) FILTER (WHERE side = 'Over' AND last_rn = 1) AS over_price,
       max(price) FILTER (WHERE side = 'Under' AND last_rn = 1) AS under_price
FROM flat GROUP BY event_id, bookmaker, stat, player
"""

FIRST_POINTS_LINE_SQL = f"""
WITH {OUTCOMES_CTE}
SELECT lower(coalesce(description, name)) AS player_key,
       arg_min(line, (fetchedAt, payloadId, bm_pos, mk_pos, pos)) AS line
FROM outcomes
WHERE contains(market, 'player_points') AND line IS NOT NULL AND coalesce(description, name) IS NOT NULL
GROUP BY 1
"""

LINE_EDGES_CTE = f"""
{OUTCOMES_CTE}, {_LATEST},
lstm AS (SELECT * FROM model_boards WHERE model = 'lstm'),
board AS (
  SELECT Name, Proj_PTS AS projection FROM lstm
  WHERE Game_Date = (SELECT max(Game_Date) FROM lstm)
  QUALIFY row_number() OVER (PARTITION BY Name ORDER BY Game_Time, Total_PRA DESC, Proj_PTS) = 1),
pl AS (
  SELECT *, CASE WHEN description IS NOT NULL THEN description
                 WHEN name NOT IN ('Over', 'Under') THEN name END AS player
  FROM outcomes
  WHERE payloadId IN (SELECT payloadId FROM latest) AND market = 'player_points' AND line IS NOT NULL),
lines AS (
  SELECT player, bookmaker, arg_min(line, (fetchedAt, payloadId, bm_pos, mk_pos, pos)) AS line
  FROM pl WHERE player IS NOT NULL GROUP BY player, bookmaker),
edges AS (
  SELECT l.player, l.bookmaker, b.projection, l.line, b.projection - l.line AS difference,
         CAST(CASE WHEN b.projection - l.line > 0 THEN 1 ELSE 0 END AS INTEGER) AS recommendation
  FROM board b JOIN lines l ON b.Name = l.player
  WHERE b.projection - l.line <> 0 AND b.projection <> 0)
"""

LINE_EDGES_SQL = f"WITH {LINE_EDGES_CTE} SELECT * FROM edges"

PRESENT_EDGES_SQL = f"""
WITH {LINE_EDGES_CTE}
SELECT player, bookmaker,
       printf('%.2f', CAST(round(CAST(coalesce(projection, 0) AS DECIMAL(20, 8)), 2) AS DOUBLE)) AS projection,
       printf('%.2f', CAST(round(CAST(coalesce(line, 0) AS DECIMAL(20, 8)), 2) AS DOUBLE)) AS line,
       printf('%.2f', CAST(round(CAST(coalesce(difference, 0) AS DECIMAL(20, 8)), 2) AS DOUBLE)) AS difference,
       CASE WHEN recommendation > 0 THEN 'OVER' ELSE 'UNDER' END AS label
FROM edges
"""

CURRENT_PREDICTIONS_CTE = """
current AS (
  SELECT * FROM player_predictions
  QUALIFY row_number() OVER (PARTITION BY model, personId ORDER BY createdAt DESC, predictionId DESC) = 1)
"""

RESOLVE_LINES_SQL = f"""
WITH {OUTCOMES_CTE}, {CURRENT_PREDICTIONS_CTE},
fl AS (
  SELECT lower(coalesce(description, name)) AS player_key,
         arg_min(line, (fetchedAt, payloadId, bm_pos, mk_pos, pos)) AS line
  FROM outcomes
  WHERE contains(market, 'player_points') AND line IS NOT NULL AND coalesce(description, name) IS NOT NULL
  GROUP BY 1),
players AS (SELECT personId, predictedPoints, lower(firstName || ' ' || lastName) AS player_key
            FROM current WHERE model = 'linear'),
matched AS (SELECT p.personId, f.line, 'feed' AS source FROM players p JOIN fl f USING (player_key))
SELECT * FROM matched
UNION ALL
SELECT personId, predictedPoints AS line, 'prediction' AS source FROM players
WHERE player_key NOT IN (SELECT player_key FROM fl) AND (SELECT count(*) FROM matched) < 10
"""

LINE_MOVEMENT_SQL = f"""
WITH {OUTCOMES_CTE},
q AS (
  SELECT event_id, bookmaker, stat, coalesce(description, name) AS player, fetchedAt, payloadId,
         arg_min(line, (bm_pos, mk_pos, pos)) AS line
  FROM outcomes
  WHERE line IS NOT NULL AND coalesce(description, name) IS NOT NULL AND fetchedAt < commence_time
  GROUP BY ALL),
m AS (
  SELECT *, lag(line) OVER (PARTITION BY event_id, bookmaker, stat, player ORDER BY fetchedAt, payloadId) AS earlier FROM q)
SELECT event_id, bookmaker, stat, player, count(*) AS quotes, arg_min(line, (fetchedAt, payloadId)) AS opening_line,
       arg_max(line, (fetchedAt, payloadId)) AS closing_line, closing_line - opening_line AS movement,
       count(*) FILTER (line <> earlier) AS moves
FROM m GROUP BY event_id, bookmaker, stat, player
"""
