SELECT year_month, count(DISTINCT driverid) AS active_drivers,
       sum(miles)::BIGINT AS total_miles, sum(gas)::BIGINT AS total_gas,
       (200 * total_miles + total_gas) // (2 * total_gas) / 100 AS fleet_mpg,
       round(avg(mpg)::DECIMAL(30, 12), 2)::DOUBLE AS avg_driver_mpg,
       min((200::BIGINT * miles + gas) // (2::BIGINT * gas)) / 100 AS min_mpg,
       max((200::BIGINT * miles + gas) // (2::BIGINT * gas)) / 100 AS max_mpg
FROM $trucks_time_series
GROUP BY year_month
ORDER BY year_month
