SELECT driverid, r.model, risky_event_count, avg_mpg,
       rank() OVER (ORDER BY risky_event_count, avg_mpg DESC NULLS LAST)::INT AS performance_rank
FROM $driver_risk JOIN $driver_mpg USING (driverid) JOIN $roster r USING (driverid)
ORDER BY performance_rank, driverid
LIMIT 20
