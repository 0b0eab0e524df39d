SELECT metric, value::DOUBLE AS value
FROM (VALUES
  ('Total Drivers', (SELECT count(*) FROM $roster)),
  ('Total Risky Events', (SELECT count(driverid) FROM $risky_events)),
  ('Average MPG', (SELECT round(avg(avg_mpg)::DECIMAL(30, 12), 2) FROM $driver_mpg)),
  ('Total Geolocation Events', (SELECT count(*) FROM geolocation)),
  ('Risky Geolocation Events', (SELECT sum(event_ind)::BIGINT FROM geolocation))
) AS figures (metric, value)
