SELECT year_month, date, year, month, quarter,
       sum(miles)::BIGINT AS total_miles, sum(gas)::BIGINT AS total_gas, avg(mpg) AS avg_mpg,
       count(driverid) AS active_drivers, stddev_samp(mpg) AS mpg_stddev,
       sum(miles) / sum(gas) AS fleet_mpg
FROM $usage_history
WHERE miles > 0 AND gas > 0
GROUP BY ALL
