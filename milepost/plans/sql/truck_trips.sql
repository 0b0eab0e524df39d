WITH gaps AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY truckid ORDER BY ts, seq) AS gap
  FROM $utc_pings
  WHERE truckid IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
              OVER (PARTITION BY truckid ORDER BY ts, seq) AS trip
  FROM gaps
)
SELECT truckid, min(ts) AS trip_start, max(ts) AS trip_end, count(*) AS pings,
       count(*) FILTER (event_ind = 1) AS risky_events,
       count(*) FILTER (idling_ind = 1) AS idling_pings, max(velocity) AS max_velocity,
       first(city ORDER BY ts, seq) FILTER (city IS NOT NULL) AS origin_city,
       last(city ORDER BY ts, seq) FILTER (city IS NOT NULL) AS destination_city
FROM numbered
GROUP BY truckid, trip
