-- Division of doubles by zero gives signed infinity here, and NaN for zero over zero.
WITH fleet AS (SELECT avg(mpg) AS mean, stddev_samp(mpg) AS std FROM $usage_history),
compared AS (
  SELECT *, (SELECT mean FROM fleet) AS fleet_mean, (SELECT std FROM fleet) AS fleet_std
  FROM $driver_mpg
  LEFT JOIN $driver_baseline USING (driverid)
  LEFT JOIN $model_baseline USING (model)
)
SELECT * EXCLUDE (iqr_lower, iqr_upper, fleet_mean, fleet_std),
       nullif((avg_mpg - hist_mean) / hist_std, 'NaN') AS z_score_personal,
       nullif((avg_mpg - model_mean) / model_std, 'NaN') AS z_score_model,
       nullif((avg_mpg - fleet_mean) / fleet_std, 'NaN') AS z_score_fleet,
       nullif((avg_mpg - hist_mean) / hist_mean * 100, 'NaN') AS pct_dev_personal,
       nullif((avg_mpg - model_mean) / model_mean * 100, 'NaN') AS pct_dev_model,
       hist_mean + 2 * hist_std AS upper_2sigma, hist_mean - 2 * hist_std AS lower_2sigma,
       hist_mean + 1.5 * hist_std AS upper_1_5sigma, hist_mean - 1.5 * hist_std AS lower_1_5sigma,
       iqr_lower, iqr_upper,
       coalesce(avg_mpg < iqr_lower OR avg_mpg > iqr_upper, false) AS outside_iqr,
       CASE WHEN abs(z_score_personal) >= 2.5 THEN 'CRITICAL'
            WHEN abs(z_score_personal) >= 2 THEN 'WARNING'
            WHEN abs(z_score_personal) >= 1.5 THEN 'WATCH'
            WHEN abs(z_score_personal) >= 1 THEN 'MONITOR' ELSE 'NORMAL' END AS alert_level,
       CASE WHEN z_score_personal < -1 THEN 'LOW'
            WHEN z_score_personal > 1 THEN 'HIGH' ELSE 'NORMAL' END AS direction,
       direction || ' - ' || alert_level AS alert_full,
       alert_level <> 'NORMAL' AS needs_attention
FROM compared
