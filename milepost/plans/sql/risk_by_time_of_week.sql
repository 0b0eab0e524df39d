SELECT isodow(ts)::INT AS day_of_week, hour(ts)::INT AS hour_of_day, count(*) AS pings,
       count(*) FILTER (event_ind = 1) AS risky_events, count(DISTINCT driverid) AS drivers,
       risky_events / pings AS risk_rate,
       risk_rate / nullif(sum(risky_events) OVER () / sum(pings) OVER (), 0) AS relative_risk
FROM $utc_pings
WHERE ts IS NOT NULL
GROUP BY day_of_week, hour_of_day
