SELECT 'trucks' AS table_name, count(*) AS row_count, 111 AS column_count FROM trucks
UNION ALL SELECT 'geolocation', count(*), 12 FROM geolocation
UNION ALL SELECT 'trucks_mg', count(*), 6 FROM trucks_mg
UNION ALL SELECT 'driver_risk', count(*), 2 FROM $driver_risk
UNION ALL SELECT 'driver_mpg', count(*), 6 FROM $driver_mpg
UNION ALL SELECT 'model_risk', count(*), 2 FROM $model_risk
UNION ALL SELECT 'city_risk', count(*), 2 FROM $city_risk
UNION ALL SELECT 'event_type_counts', count(*), 2 FROM $event_type_counts
