SELECT driverid, city AS primary_city
FROM geolocation
WHERE driverid IS NOT NULL
GROUP BY driverid, city
QUALIFY row_number() OVER (PARTITION BY driverid ORDER BY count(city) DESC, city) = 1
