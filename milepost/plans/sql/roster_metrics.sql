SELECT driverid, r.model, d.risky_event_count, avg_mpg, m.risky_event_count AS model_risky_events
FROM $roster r
LEFT JOIN $driver_risk d USING (driverid)
LEFT JOIN $driver_mpg USING (driverid)
LEFT JOIN $model_risk m ON m.model = r.model
