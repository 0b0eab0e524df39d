SELECT avg(fleet_mpg) FILTER (year = 2009) AS first_year_mpg,
       avg(fleet_mpg) FILTER (year = 2013) AS last_year_mpg,
       (last_year_mpg - first_year_mpg) / first_year_mpg * 100 AS change_percent,
       CASE change_percent > 0 WHEN true THEN 'IMPROVED' WHEN false THEN 'DECLINED' END AS trend
FROM $fleet_monthly
