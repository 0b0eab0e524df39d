WITH drivers AS (
  SELECT CASE WHEN risky_event_count >= 7 THEN 'High Risk (7+)'
              WHEN risky_event_count >= 4 THEN 'Medium Risk (4-6)'
              ELSE 'Low Risk (0-3)' END AS risk_group,
         avg_mpg AS mpg
  FROM $driver_risk JOIN $driver_mpg USING (driverid)
)
SELECT risk_group, count(*) AS driver_count,
       round(avg(mpg)::DECIMAL(30, 12), 2)::DOUBLE AS avg_mpg,
       round(min(mpg)::DECIMAL(30, 12), 2)::DOUBLE AS min_mpg,
       round(max(mpg)::DECIMAL(30, 12), 2)::DOUBLE AS max_mpg,
       round(stddev_pop(mpg)::DECIMAL(30, 12), 2)::DOUBLE AS stddev_mpg
FROM drivers
GROUP BY risk_group
ORDER BY avg_mpg DESC NULLS LAST, risk_group
