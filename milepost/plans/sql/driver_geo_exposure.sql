SELECT driverid, count(*) AS geo_risky_events, count(DISTINCT city) AS risky_cities_count,
       avg(velocity) AS avg_velocity_during_events
FROM $risky_events
WHERE driverid IS NOT NULL
GROUP BY driverid
