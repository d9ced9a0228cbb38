"""Reference SQL (DuckDB dialect) for the current list of events."""

READ_EVENTS_SQL = """
WITH docs AS (SELECT payloadId, fetchedAt, CAST(body AS JSON) AS j FROM odds_payloads WHERE json_valid(body)),
listed AS (SELECT payloadId, fetchedAt, CASE WHEN json_type(j) = 'ARRAY' THEN CAST(j AS JSON[]) ELSE [j] END AS events FROM docs),
e AS (SELECT payloadId, fetchedAt, place, events[place + 1] AS event FROM listed, range(len(events)) t(place)),
newest AS (
  SELECT event ->> '$.id' AS event_id, event FROM e WHERE json_type(event) = 'OBJECT' AND event ->> '$.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetchedAt DESC, payloadId DESC, place DESC) = 1)
SELECT event_id, TRY_CAST(event ->> '$.commence_time' AS TIMESTAMPTZ) AS commence_time, event ->> '$.home_team' AS home_team,
       event ->> '$.away_team' AS away_team,
       array_to_string(list_sort(list_filter(json_keys(event), lambda k: k NOT IN ('id', 'commence_time', 'home_team', 'away_team'))), ',')
         AS other_fields
FROM newest
"""
