WITH sizes AS (
  SELECT 'geolocation' AS table_name, count(*) AS row_count, 12 AS column_count,
         count(DISTINCT driverid) AS distinct_drivers
  FROM geolocation
  UNION ALL SELECT 'trucks', count(*), 111, count(DISTINCT driverid) FROM trucks
  UNION ALL SELECT 'trucks_mg', count(*), 6, count(DISTINCT driverid) FROM trucks_mg
)
SELECT *, row_count // nullif(distinct_drivers, 0) AS rows_per_driver FROM sizes
