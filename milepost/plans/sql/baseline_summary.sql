SELECT count(*) AS driver_count, avg(hist_mean) AS avg_hist_mean, avg(hist_std) AS avg_hist_std
FROM $driver_baseline
