SELECT driverid, model,
       count(*) FILTER (event = 'overspeed') AS overspeed_count,
       count(*) FILTER (event = 'lane departure') AS lane_departure_count,
       count(*) FILTER (event = 'unsafe following distance') AS unsafe_following_count,
       count(*) FILTER (event = 'unsafe tail distance') AS unsafe_tail_count,
       count(*) AS total_risky_events, count(*) AS reported_risk_count
FROM $risky_events JOIN $roster USING (driverid)
GROUP BY driverid, model
ORDER BY total_risky_events DESC, driverid
LIMIT 20
