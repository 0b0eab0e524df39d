WITH candidates AS (
  SELECT driverid, truckid, year_month, miles, gas, upload_id, line_no
  FROM $unpivot_uploaded_months WHERE miles IS NOT NULL AND gas IS NOT NULL
  UNION ALL
  SELECT driverid, truckid, year_month, miles, gas, NULL, NULL FROM $trucks_time_series
),
winners AS (
  SELECT * FROM candidates
  WHERE driverid IS NOT NULL AND truckid IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY driverid, truckid, year_month
    ORDER BY upload_id DESC NULLS LAST, line_no DESC, miles DESC, gas DESC
  ) = 1
)
SELECT driverid, truckid, year_month, miles, gas, miles / gas AS mpg, upload_id
FROM winners
WHERE miles > 0 AND gas > 0
