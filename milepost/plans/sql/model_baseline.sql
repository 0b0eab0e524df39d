SELECT model, round_even(avg(mpg) * 10000, 0) / 10000 AS model_mean,
       round_even(stddev_samp(mpg) * 10000, 0) / 10000 AS model_std
FROM $usage_history
WHERE model IS NOT NULL
GROUP BY model
