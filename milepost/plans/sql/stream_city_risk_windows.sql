WITH windowed AS (
  SELECT *, time_bucket(INTERVAL 30 MINUTE, ts) - to_minutes(unnest([0, 30])) AS window_start
  FROM $utc_pings
  WHERE ts IS NOT NULL AND city IS NOT NULL
)
SELECT window_start, city, state, count(*) AS total_events,
       count(*) FILTER (event_ind = 1) AS risky_events,
       count(*) FILTER (idling_ind = 1) AS idling_events, avg(velocity) AS avg_velocity
FROM windowed
GROUP BY window_start, city, state
HAVING risky_events > 0
