SELECT driverid, max(seq) AS last_seq,
       arg_max(latitude, seq) FILTER (NOT isnan(latitude)) AS last_latitude,
       arg_max(longitude, seq) FILTER (NOT isnan(longitude)) AS last_longitude,
       arg_max(city, seq) FILTER (city IS NOT NULL) AS last_city,
       arg_max(state, seq) FILTER (state IS NOT NULL) AS last_state
FROM geolocation
WHERE driverid IS NOT NULL
GROUP BY driverid
