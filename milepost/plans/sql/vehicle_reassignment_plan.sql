WITH own_trucks AS (
  SELECT driverid, min(truckid) AS truckid
  FROM $roster JOIN trucks USING (driverid, model)
  GROUP BY driverid
  QUALIFY row_number() OVER (PARTITION BY min(truckid) ORDER BY driverid) = 1
),
drivers AS (
  SELECT driverid, truckid, model, risky_event_count AS driver_risk,
         sum(risky_event_count) OVER same_model / count(*) OVER same_model AS model_rate,
         count(*) OVER same_model AS model_drivers, model_risky_events
  FROM $driver_profile LEFT JOIN own_trucks USING (driverid)
  WINDOW same_model AS (PARTITION BY lower(trim(model, ' ')))
),
critical AS (
  SELECT row_number() OVER (ORDER BY truckid IS NULL, model_rate DESC, driver_risk DESC, driverid)
           AS priority,
         * EXCLUDE (model_drivers, model_risky_events)
  FROM drivers
  WHERE driver_risk > 6 AND model_risky_events > 50
),
partners AS (
  SELECT row_number() OVER (ORDER BY model_rate, driver_risk, driverid) AS priority, *
  FROM drivers
  WHERE driver_risk <= 3 AND truckid IS NOT NULL AND model_drivers >= 10
)
SELECT c.*, p.driverid AS partner_driverid, p.truckid AS partner_truckid, p.model AS partner_model,
       p.driver_risk AS partner_driver_risk, p.model_rate AS partner_model_rate,
       CASE WHEN c.truckid IS NULL THEN 'no_own_truck'
            WHEN p.driverid IS NULL THEN 'no_safer_truck' ELSE 'swapped' END AS outcome
FROM critical c
LEFT JOIN partners p
  ON p.priority = c.priority AND p.model_rate < c.model_rate AND c.truckid IS NOT NULL
