SELECT year, count(DISTINCT driverid) AS drivers,
       round(avg(mpg)::DECIMAL(30, 12), 2)::DOUBLE AS avg_mpg,
       sum(miles)::BIGINT AS total_miles, sum(gas)::BIGINT AS total_gas
FROM $trucks_time_series
GROUP BY year
ORDER BY year
