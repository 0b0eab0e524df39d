WITH mentions AS (
  SELECT driverid, model, 'roster' AS source FROM trucks
  UNION ALL SELECT driverid, model, 'reading' FROM trucks_mg
  UNION ALL SELECT driverid, NULL, 'ping' FROM geolocation
)
SELECT driverid,
       count(*) FILTER (source = 'roster') AS roster_rows,
       count(*) FILTER (source = 'reading') AS reading_rows,
       count(*) FILTER (source = 'ping') AS ping_rows,
       count(DISTINCT model) AS models,
       CASE WHEN roster_rows = 0 THEN 'not_on_roster' WHEN roster_rows > 1 THEN 'repeated'
            WHEN reading_rows = 0 THEN 'no_readings' WHEN ping_rows = 0 THEN 'no_pings'
            WHEN models > 1 THEN 'model_conflict' ELSE 'ok' END AS status
FROM mentions
WHERE driverid IS NOT NULL
GROUP BY driverid
