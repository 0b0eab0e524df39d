WITH cities AS (
  SELECT city, state, count(*) AS total_events, sum(event_ind)::BIGINT AS risky_events,
         (20000 * risky_events + total_events) // (2 * total_events) / 100 AS risk_percentage,
         avg(velocity) AS avg_velocity, sum(idling_ind)::BIGINT AS idling_events
  FROM geolocation
  GROUP BY city, state
)
SELECT cities.*, risky_event_count AS city_total_risk
FROM cities LEFT JOIN $city_risk USING (city)
WHERE risky_events > 0
ORDER BY risky_events DESC, city NULLS LAST, state NULLS LAST
LIMIT 20
