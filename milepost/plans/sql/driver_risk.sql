SELECT driverid, count(*) FILTER (event_ind = 1) AS risky_event_count
FROM geolocation
WHERE driverid IS NOT NULL
GROUP BY driverid
