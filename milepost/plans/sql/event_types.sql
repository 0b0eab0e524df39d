SELECT event, count(*) AS pings,
       count(*) FILTER (event_ind = 1) AS risky_pings,
       count(*) FILTER (event_ind = 0) AS safe_pings,
       count(*) FILTER (event_ind IS NULL OR event_ind NOT IN (0, 1)) AS unclear_pings
FROM geolocation
GROUP BY event
