WITH activity AS (
  SELECT driverid, date_trunc('month', ts)::DATE AS month, count(*) AS pings,
         count(*) FILTER (event_ind = 1) AS risky_events
  FROM $utc_pings WHERE driverid NOT NULL AND ts NOT NULL GROUP BY ALL
),
fuel AS (
  SELECT driverid, date_trunc('month', read_on)::DATE AS month,
         sum(miles)::BIGINT AS miles, sum(gas)::BIGINT AS gas
  FROM $validate_readings WHERE status = 'ok' GROUP BY ALL
),
months AS (
  SELECT *, miles / gas AS mpg, risky_events * 1000 / miles AS event_rate
  FROM activity FULL JOIN fuel USING (driverid, month)
)
SELECT m.driverid, strftime(m.month, '%Y-%m') AS year_month, risk_category,
       coalesce(m.pings, 0) AS pings, coalesce(m.risky_events, 0) AS risky_events,
       m.miles, m.gas, m.mpg, m.event_rate, b.mpg AS previous_mpg, b.event_rate AS previous_event_rate
FROM months m
LEFT JOIN months b ON b.driverid = m.driverid AND b.month + INTERVAL 1 MONTH = m.month
LEFT JOIN $driver_risk_scores s ON s.driverid = m.driverid
