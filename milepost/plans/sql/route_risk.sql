SELECT origin_city, destination_city, count(*) AS trips, count(DISTINCT truckid) AS truck_count,
       count(*) FILTER (t.risky_events > 0) AS risky_trips, sum(t.pings)::BIGINT AS pings,
       sum(t.risky_events)::BIGINT AS risky_events, sum(t.risky_events) / sum(t.pings) AS risk_rate
FROM $truck_trips t
WHERE origin_city <> destination_city
GROUP BY origin_city, destination_city
