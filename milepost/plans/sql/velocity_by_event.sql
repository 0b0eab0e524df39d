SELECT event, count(*) AS event_count,
       round(avg(velocity)::DECIMAL(30, 12), 2)::DOUBLE AS avg_velocity,
       min(velocity) AS min_velocity, max(velocity) AS max_velocity,
       quantile_cont(velocity, 0.5) AS median_velocity,
       quantile_cont(velocity, 0.95) AS p95_velocity
FROM $risky_events
GROUP BY event
ORDER BY avg_velocity DESC NULLS LAST, event NULLS LAST
