WITH fixes AS (
  SELECT truckid, ts, radians(latitude) AS lat, radians(longitude) AS lon
  FROM $utc_pings
  WHERE truckid NOT NULL AND ts NOT NULL AND latitude BETWEEN -90 AND 90
    AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
  QUALIFY row_number() OVER (PARTITION BY truckid, ts ORDER BY seq) = 1
),
legs AS (
  SELECT truckid, strftime(ts, '%Y-%m') AS year_month,
         CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 2 * 3958.8 * asin(least(1, sqrt(
           sin((lat - lag(lat) OVER w) / 2) ^ 2
           + cos(lat) * cos(lag(lat) OVER w) * sin((lon - lag(lon) OVER w) / 2) ^ 2))) END AS miles
  FROM fixes
  WINDOW w AS (PARTITION BY truckid ORDER BY ts)
),
tracked AS (
  SELECT truckid, year_month, count(miles) AS legs, coalesce(sum(miles), 0) AS tracked_miles
  FROM legs GROUP BY ALL
),
reported AS (
  SELECT truckid, strftime(read_on, '%Y-%m') AS year_month, sum(miles)::BIGINT AS reported_miles
  FROM $validate_readings WHERE status = 'ok' GROUP BY ALL
),
ratios AS (
  SELECT *, reported_miles / nullif(tracked_miles, 0) AS miles_ratio
  FROM tracked LEFT JOIN reported USING (truckid, year_month)
),
limits AS (
  SELECT year_month,
         2.5 * quantile_cont(miles_ratio, 0.75) - 1.5 * quantile_cont(miles_ratio, 0.25) AS fence
  FROM ratios GROUP BY ALL
)
SELECT ratios.*, fence AS ratio_limit, coalesce(miles_ratio > fence * (1 + 1e-14), false) AS suspect
FROM ratios JOIN limits USING (year_month)
