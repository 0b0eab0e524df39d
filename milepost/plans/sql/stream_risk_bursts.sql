WITH moments AS (SELECT DISTINCT driverid, ts FROM $risky_events)
SELECT m.driverid, m.ts AS alert_ts, min(earlier.ts) AS first_ts, count(*) AS incidents
FROM moments m
JOIN moments earlier
  ON earlier.driverid = m.driverid AND earlier.ts BETWEEN m.ts - INTERVAL 30 MINUTE AND m.ts
GROUP BY m.driverid, m.ts
HAVING count(*) >= 3
