SELECT seq, driverid, event, city, state, velocity, event_ind, idling_ind, model,
       d.risky_event_count, c.risky_event_count AS city_total_risk
FROM geolocation
JOIN $roster USING (driverid)
JOIN $driver_risk d USING (driverid)
LEFT JOIN $city_risk c USING (city)
