SELECT driverid, model, avg_mpg, hist_mean, hist_std, z_score_personal, pct_dev_personal,
       alert_level, direction
FROM $fuel_warnings
WHERE needs_attention
ORDER BY z_score_personal, driverid
