SELECT *
FROM (
  SELECT count(mpg) AS mpg_values, avg(mpg) AS fleet_mean, stddev_samp(mpg) AS fleet_std
  FROM $usage_history
) POSITIONAL JOIN $baseline_summary
