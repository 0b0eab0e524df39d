SELECT event, count(*) AS risky_event_count FROM geolocation WHERE event_ind = 1 GROUP BY event
