SELECT driverid, count(*) AS months, min(year_month) AS first_month, max(year_month) AS last_month,
       round(regr_slope(mpg, elapsed / 12)::DECIMAL(30, 12), 4)::DOUBLE AS mpg_per_year,
       CASE WHEN mpg_per_year > 0 THEN 'IMPROVED' ELSE 'DECLINED' END AS trend
FROM $driver_months
GROUP BY driverid
HAVING count(*) >= 12
