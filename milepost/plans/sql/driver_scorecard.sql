WITH ranks AS (
  SELECT driverid,
         rank() OVER (ORDER BY risky_event_count, avg_mpg DESC NULLS LAST) AS fleet_rank,
         CASE WHEN r.model IS NOT NULL THEN
           rank() OVER (PARTITION BY r.model ORDER BY risky_event_count, avg_mpg DESC NULLS LAST)
         END AS model_rank
  FROM $roster r JOIN $driver_risk USING (driverid) JOIN $driver_mpg USING (driverid)
)
SELECT * FROM $roster_metrics LEFT JOIN ranks USING (driverid)
