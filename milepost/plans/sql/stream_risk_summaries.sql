SELECT 'driver_risk' AS summary, driverid AS subject, risky_event_count FROM $driver_risk
UNION ALL SELECT 'model_risk', * FROM $model_risk
UNION ALL SELECT 'city_risk', * FROM $city_risk
UNION ALL SELECT 'event_type_counts', * FROM $event_type_counts
