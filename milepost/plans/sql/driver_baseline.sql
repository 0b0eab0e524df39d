WITH exact AS (
  SELECT driverid, avg(mpg) AS hist_mean, stddev_samp(mpg) AS hist_std,
         min(mpg) AS hist_min, max(mpg) AS hist_max, quantile_cont(mpg, 0.5) AS hist_median,
         quantile_cont(mpg, 0.25) AS hist_q1, quantile_cont(mpg, 0.75) AS hist_q3
  FROM $usage_history
  WHERE driverid IS NOT NULL
  GROUP BY driverid
),
rounded AS (SELECT driverid, round_even(COLUMNS('hist_') * 10000, 0) / 10000 FROM exact)
SELECT *, hist_q1 - 1.5 * (hist_q3 - hist_q1) AS iqr_lower,
       hist_q3 + 1.5 * (hist_q3 - hist_q1) AS iqr_upper
FROM rounded
