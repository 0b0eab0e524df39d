SELECT model, count(*) FILTER (event_ind = 1) AS risky_event_count
FROM $roster LEFT JOIN geolocation USING (driverid)
WHERE model IS NOT NULL
GROUP BY model
