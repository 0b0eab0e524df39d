WITH uploaded AS (
  SELECT nullif(fields[1], '') AS driverid, nullif(fields[2], '') AS truckid,
         CASE WHEN regexp_full_match(fields[4], ' *\d\d?/\d\d?/(19|[2-9]\d)\d\d *')
              THEN try_strptime(trim(fields[4], ' '), '%d/%m/%Y')::DATE END AS read_on,
         nullif(fields[3], '') AS model,
         try_cast(fields[5] AS INT) AS miles, try_cast(fields[6] AS INT) AS gas, upload_id, line_no
  FROM $accepted_lines
  WHERE dataset = 'trucks_mg' AND len(fields) = 6
    AND regexp_full_match(fields[5], '-?\d{1,9}') AND regexp_full_match(fields[6], '-?\d{1,9}')
),
candidates AS (
  SELECT * FROM uploaded
  WHERE driverid IS NOT NULL AND truckid IS NOT NULL AND read_on IS NOT NULL
    AND miles > 0 AND gas > 0
  UNION ALL
  SELECT driverid, truckid, read_on, model, miles, gas, NULL, NULL
  FROM $validate_readings WHERE status = 'ok'
)
SELECT * EXCLUDE (line_no) FROM candidates
QUALIFY row_number() OVER (
  PARTITION BY driverid, truckid, read_on
  ORDER BY upload_id DESC NULLS LAST, line_no DESC, miles DESC, gas DESC, model NULLS LAST
) = 1
