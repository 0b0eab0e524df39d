WITH drivers AS (
  SELECT model, direction, total_gas AS used, total_miles / hist_mean AS due
  FROM $fuel_warnings
  WHERE avg_mpg > 0 AND hist_mean > 0
)
SELECT model, count(*) AS driver_count, sum(used)::BIGINT AS total_gas, sum(due) AS expected_gas,
       sum(used - due) AS excess_gas, count(*) FILTER (direction = 'LOW') AS low_mpg_drivers,
       coalesce(sum(used - due) FILTER (direction = 'LOW'), 0) AS alert_excess_gas
FROM drivers
GROUP BY model
ORDER BY alert_excess_gas DESC, model NULLS LAST
