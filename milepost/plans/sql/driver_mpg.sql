SELECT driverid, min(truckid) AS truckid, min(model) AS model,
       sum(miles)::BIGINT AS total_miles, sum(gas)::BIGINT AS total_gas,
       CASE WHEN total_gas > 0 THEN total_miles / total_gas END AS avg_mpg
FROM trucks_mg
WHERE driverid IS NOT NULL AND miles IS NOT NULL AND gas IS NOT NULL
GROUP BY driverid
