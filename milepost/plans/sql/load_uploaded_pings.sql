WITH judged AS (
  SELECT upload_id, line_no,
         CASE WHEN fields = [''] THEN 'blank'
              WHEN len(fields) <> 10 THEN 'field_count'
              WHEN false IN [regexp_full_match(n, '(-?\d{1,9}(\.\d+)?)?') FOR n IN fields[4:5]]
                OR false IN [regexp_full_match(n, '(-?\d{1,9})?') FOR n IN fields[8:10]]
                THEN 'bad_number'
              ELSE 'ok' END AS status,
         CASE WHEN status = 'ok' THEN [nullif(field, '') FOR field IN fields] END AS f
  FROM $accepted_lines
  WHERE dataset = 'geolocation'
)
SELECT upload_id, line_no, status, f[1] AS truckid, f[2] AS driverid, f[3] AS event,
       f[4]::DOUBLE AS latitude, f[5]::DOUBLE AS longitude, f[6] AS city, f[7] AS state,
       f[8]::INT AS velocity, f[9]::INT AS event_ind, f[10]::INT AS idling_ind
FROM judged
