SELECT driverid, model, risk_factor, risky_event_count, avg_mpg, hist_mean, pct_dev_personal,
       alert_level, primary_city, last_state, total_miles
FROM $comprehensive_risk
WHERE risk_factor >= 7 AND alert_level <> 'NORMAL'
