WITH visits AS (
  SELECT driverid, city, count(*) AS total_observations, sum(idling_ind)::BIGINT AS idling_count
  FROM geolocation
  GROUP BY driverid, city
)
SELECT driverid, model, city, total_observations, idling_count,
       (20000 * idling_count + total_observations) // (2 * total_observations) / 100
         AS idling_percentage,
       risky_event_count
FROM visits JOIN $roster USING (driverid) JOIN $driver_risk USING (driverid)
WHERE idling_count > 5
ORDER BY idling_count DESC, driverid, city NULLS LAST
LIMIT 20
