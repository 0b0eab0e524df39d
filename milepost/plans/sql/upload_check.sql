WITH headers AS (
  SELECT upload_id, fields FROM $upload_fields WHERE line_no = 1
),
month_pairs AS (
  SELECT upload_id, unnest(fields[4:-1:2]) AS miles, unnest(fields[5:-1:2]) AS gas FROM headers
),
sound_months AS (
  SELECT upload_id FROM month_pairs
  GROUP BY upload_id
  HAVING count(DISTINCT miles) = count(*) AND count(gas) = count(*)
     AND bool_and(gas = miles[1:5] || '_gas')
     AND bool_and(regexp_full_match(miles, '[a-z]{3}\d\d_miles'))
     AND count(try_strptime(miles[1:3], '%b')) = count(*)
)
SELECT upload_id, dataset, file_name,
       (SELECT count(*) FROM upload_lines l WHERE l.upload_id = u.upload_id AND line_no > 1)
         AS data_lines,
       CASE
         WHEN upload_id < max(upload_id) OVER (PARTITION BY dataset, file_name) THEN 'replaced'
         WHEN fields IS NULL THEN 'empty'
         WHEN dataset = 'geolocation'
              AND fields = ['truckid', 'driverid', 'event', 'latitude', 'longitude', 'city',
                            'state', 'velocity', 'event_ind', 'idling_ind'] THEN 'accepted'
         WHEN dataset = 'trucks_mg'
              AND fields = ['driverid', 'truckid', 'model', 'date', 'miles', 'gas'] THEN 'accepted'
         WHEN dataset = 'trucks' AND fields[1:3] = ['driverid', 'truckid', 'model']
              AND upload_id IN (FROM sound_months) THEN 'accepted'
         ELSE 'bad_header'
       END AS status
FROM uploads u LEFT JOIN headers USING (upload_id)
