SELECT driverid,
       trunc(risky_event_count / nullif(max(risky_event_count) OVER (), 0) * 100)::INT
         AS behavior_score,
       risky_event_count
FROM $driver_risk
