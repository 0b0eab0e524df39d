WITH months AS (SELECT year_month, avg_driver_mpg AS avg_mpg FROM $monthly_fleet_report)
(SELECT 'Best Months' AS category, * FROM months ORDER BY avg_mpg DESC, year_month LIMIT 5)
UNION ALL
(SELECT 'Worst Months', * FROM months ORDER BY avg_mpg, year_month LIMIT 5)
