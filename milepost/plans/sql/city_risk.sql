SELECT city, count(*) AS risky_event_count
FROM geolocation
WHERE event_ind = 1 AND city IS NOT NULL
GROUP BY city
