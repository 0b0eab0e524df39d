SELECT state, count(DISTINCT driverid) AS unique_drivers, count(DISTINCT city) AS unique_cities,
       count(*) AS total_events, sum(event_ind)::BIGINT AS risky_events,
       round((risky_events * 100 / total_events)::DECIMAL(30, 12), 2)::DOUBLE AS risk_percentage,
       round(avg(velocity)::DECIMAL(30, 12), 2)::DOUBLE AS avg_velocity
FROM geolocation
GROUP BY state
ORDER BY risky_events DESC NULLS LAST, state NULLS LAST
