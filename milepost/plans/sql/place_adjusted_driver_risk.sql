WITH RECURSIVE placed AS (
  SELECT driverid, city, coalesce(event_ind = 1, false)::INT AS risky, avg(risky) OVER () AS rate
  FROM geolocation
  WHERE driverid IS NOT NULL AND city IS NOT NULL
),
effects (iteration, driverid, pings, risky_events, expected_events, driver_effect) AS (
  SELECT DISTINCT 0, driverid, 0::BIGINT, 0::BIGINT, 0::DOUBLE, 1::DOUBLE FROM placed
  UNION ALL
  SELECT iteration + 1, driverid, count(*), sum(risky), sum(rate * city_effect),
         (sum(risky) + 1) / (sum(rate * city_effect) + 1)
  FROM (
    SELECT iteration, driverid, risky, rate,
           (sum(risky) OVER same_city + 1) / (rate * sum(driver_effect) OVER same_city + 1)
             AS city_effect
    FROM effects JOIN placed USING (driverid)
    WHERE iteration < 10
    WINDOW same_city AS (PARTITION BY city)
  )
  GROUP BY iteration, driverid
)
SELECT * EXCLUDE (iteration) FROM effects WHERE iteration = 10
