SELECT driverid, model, risky_event_count AS driver_risk, model_risky_events AS model_risk,
       driver_risk + model_risk AS combined_risk, avg_mpg,
       CASE WHEN driver_risk > 6 AND model_risk > 50 THEN 'CRITICAL - Reassign Vehicle'
            WHEN driver_risk > 6 OR model_risk > 50 THEN 'HIGH - Monitor Closely'
            ELSE 'ACCEPTABLE' END AS recommendation
FROM $driver_profile
ORDER BY combined_risk DESC, driverid
LIMIT 20
