SELECT driverid, model, risk_factor, base_event_risk, fuel_penalty, model_penalty,
       risky_event_count, avg_mpg, hist_mean, pct_dev_personal, alert_level, fuel_alert,
       dual_concern, primary_city, last_state
FROM $comprehensive_risk
WHERE risk_factor >= 7
ORDER BY risk_factor DESC, driverid
