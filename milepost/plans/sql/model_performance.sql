SELECT model, count(*) AS driver_count, avg(risky_event_count) AS avg_risk_events,
       avg(avg_mpg) AS avg_fuel_efficiency, max(model_risky_events) AS total_model_risk,
       CASE WHEN avg_risk_events > 5 THEN 'High Risk'
            WHEN avg_risk_events > 3 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_category
FROM $roster_metrics
GROUP BY model
ORDER BY avg_risk_events DESC NULLS LAST, model NULLS LAST
