-- Each driver's MPG per valid month, with the months since January 2009.
SELECT driverid, year_month, (year - 2009) * 12 + month - 1 AS elapsed, sum(miles) / sum(gas) AS mpg
FROM $trucks_time_series
WHERE driverid IS NOT NULL
GROUP BY ALL
