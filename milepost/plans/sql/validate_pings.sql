SELECT seq, 'resent' AS issue FROM geolocation
QUALIFY row_number() OVER (
  PARTITION BY truckid, driverid, event, latitude, longitude, city, state,
               velocity, event_ind, idling_ind, ts
  ORDER BY seq
) > 1
UNION ALL
SELECT seq, 'no_id' FROM geolocation WHERE driverid IS NULL OR truckid IS NULL
UNION ALL
SELECT seq, 'no_time' FROM geolocation WHERE ts IS NULL
UNION ALL
SELECT seq, 'bad_position' FROM geolocation
WHERE latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
   OR abs(latitude) > 90 OR abs(longitude) > 180 OR (latitude = 0 AND longitude = 0)
UNION ALL
SELECT seq, 'bad_velocity' FROM geolocation WHERE velocity IS NULL OR velocity < 0 OR velocity > 120
UNION ALL
SELECT seq, 'bad_flag' FROM geolocation
WHERE coalesce(event_ind, -1) NOT IN (0, 1) OR coalesce(idling_ind, -1) NOT IN (0, 1)
UNION ALL
SELECT seq, 'label_conflict' FROM geolocation
WHERE (event = 'normal' AND event_ind = 1)
   OR (event IN ('overspeed', 'lane departure', 'unsafe following distance', 'unsafe tail distance')
       AND event_ind = 0)
