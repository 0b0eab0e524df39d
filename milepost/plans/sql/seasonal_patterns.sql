SELECT quarter, avg(fleet_mpg) AS avg_quarterly_mpg, avg(total_miles) AS avg_quarterly_miles
FROM $fleet_monthly
GROUP BY quarter
ORDER BY quarter
