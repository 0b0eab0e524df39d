SELECT driverid, d.risky_event_count, avg_mpg, r.model, m.risky_event_count AS model_risky_events
FROM $driver_risk d
JOIN $driver_mpg USING (driverid)
JOIN $roster r USING (driverid)
JOIN $model_risk m ON m.model = r.model
