WITH cells AS (
  SELECT upload_id, l.line_no, l.fields, unnest(h.fields[4:-1:2]) AS heading,
         unnest(l.fields[4:-1:2]) AS miles, unnest(l.fields[5:-1:2]) AS gas
  FROM $accepted_lines l JOIN $upload_fields h USING (upload_id)
  WHERE dataset = 'trucks' AND h.line_no = 1 AND len(l.fields) = len(h.fields)
    AND false NOT IN [regexp_full_match(n, '(-?\d{1,9})?') FOR n IN l.fields[4:]]
)
SELECT upload_id, line_no, nullif(fields[1], '') AS driverid, nullif(fields[2], '') AS truckid,
       nullif(fields[3], '') AS model,
       '20' || heading[4:5] || strftime(try_strptime(heading[1:3], '%b'), '-%m') AS year_month,
       try_cast(miles AS INT) AS miles, try_cast(gas AS INT) AS gas
FROM cells
