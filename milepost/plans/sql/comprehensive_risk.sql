WITH points AS (
  SELECT driverid, model, total_miles, total_gas, avg_mpg, hist_mean, z_score_personal,
         pct_dev_personal, alert_level, d.risky_event_count,
         1 + d.risky_event_count / nullif(max(d.risky_event_count) OVER (), 0) * 7
           AS base_event_risk,
         least(coalesce(abs(z_score_personal), 0), 2) AS fuel_penalty,
         coalesce(m.risky_event_count / nullif(max(m.risky_event_count) OVER (), 0), 0)
           AS model_penalty,
         m.risky_event_count AS model_risky_events
  FROM $driver_risk d
  LEFT JOIN $fuel_warnings USING (driverid)
  LEFT JOIN $model_risk m USING (model)
)
SELECT points.* EXCLUDE (model_risky_events),
       CASE WHEN base_event_risk IS NOT NULL THEN
         round_even(least(base_event_risk + fuel_penalty + model_penalty, 10) * 100, 0) / 100
       END AS risk_factor,
       CASE WHEN risk_factor >= 7 THEN 'HIGH RISK'
            WHEN risk_factor >= 5 THEN 'MEDIUM RISK' ELSE 'LOW RISK' END AS risk_level,
       risk_level = 'HIGH RISK' AS high_risk_flag,
       coalesce(alert_level <> 'NORMAL', false) AS fuel_alert,
       high_risk_flag AND fuel_alert AS dual_concern,
       primary_city, last_state, last_latitude, last_longitude, model_risky_events,
       coalesce(c.risky_event_count, 0) AS city_risky_events
FROM points
LEFT JOIN $driver_locations USING (driverid)
LEFT JOIN $city_risk c ON c.city = primary_city
