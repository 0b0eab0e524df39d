WITH judged AS (
  SELECT m.driverid, m.year_month, m.mpg, avg(b.mpg) AS base_mean, stddev_samp(b.mpg) AS base_std
  FROM $driver_months m
  JOIN $driver_months b ON b.driverid = m.driverid AND m.elapsed - b.elapsed BETWEEN 1 AND 12
  GROUP BY ALL
  HAVING count(*) >= 6 AND base_std > 0.000001
)
SELECT *, (mpg - base_mean) / base_std AS z_score,
       CASE WHEN abs(z_score) >= 2.5 THEN 'CRITICAL' WHEN abs(z_score) >= 2 THEN 'WARNING'
            WHEN abs(z_score) >= 1.5 THEN 'WATCH' ELSE 'MONITOR' END AS alert_level
FROM judged
WHERE abs(z_score) >= 1
