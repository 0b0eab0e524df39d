SELECT 1 AS report_no, 'driver_ranking' AS report, count(*) AS row_count FROM $driver_ranking
UNION ALL SELECT 2, 'model_performance', count(*) FROM $model_performance
UNION ALL SELECT 3, 'city_hotspots', count(*) FROM $city_hotspots
UNION ALL SELECT 4, 'driver_event_mix', count(*) FROM $driver_event_mix
UNION ALL SELECT 5, 'mpg_by_risk_group', count(*) FROM $mpg_by_risk_group
UNION ALL SELECT 6, 'velocity_by_event', count(*) FROM $velocity_by_event
UNION ALL SELECT 7, 'idling_hotspots', count(*) FROM $idling_hotspots
UNION ALL SELECT 8, 'state_risk_summary', count(*) FROM $state_risk_summary
UNION ALL SELECT 9, 'driver_model_mismatch', count(*) FROM $driver_model_mismatch
UNION ALL SELECT 10, 'fleet_statistics', count(*) FROM $fleet_statistics
