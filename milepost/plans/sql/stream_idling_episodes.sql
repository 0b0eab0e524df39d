WITH gaps AS (
  SELECT truckid, ts, seq, ts - lag(ts) OVER (PARTITION BY truckid ORDER BY ts, seq) AS gap
  FROM $utc_pings
  WHERE idling_ind = 1 AND truckid IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (gap >= INTERVAL 10 MINUTE)
              OVER (PARTITION BY truckid ORDER BY ts, seq) AS episode
  FROM gaps
)
SELECT truckid, min(ts) AS episode_start, max(ts) AS episode_end,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS idle_seconds, count(*) AS pings
FROM numbered
GROUP BY truckid, episode
HAVING idle_seconds >= 900
