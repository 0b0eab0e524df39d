SELECT ts::DATE AS event_date, count(*) AS pings, count(*) FILTER (event_ind = 1) AS risky_events,
       count(DISTINCT driverid) AS drivers
FROM (SELECT DISTINCT * EXCLUDE (seq) FROM $utc_pings)
GROUP BY event_date
