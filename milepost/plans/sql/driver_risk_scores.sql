WITH parts AS (
  SELECT * REPLACE (
    coalesce(geo_risk_score, 0) AS geo_risk_score,
    coalesce(geo_risky_events, 0) AS geo_risky_events,
    coalesce(risky_cities_count, 0) AS risky_cities_count
  )
  FROM $behavior_score
  LEFT JOIN $efficiency_score USING (driverid)
  LEFT JOIN $geo_risk_score USING (driverid)
  LEFT JOIN $vehicle_risk_score USING (driverid)
)
SELECT *,
       trunc(behavior_score * 0.40::DOUBLE + efficiency_score * 0.20::DOUBLE
             + geo_risk_score * 0.25::DOUBLE + vehicle_risk_score * 0.15::DOUBLE)::INT
         AS composite_risk_score,
       CASE WHEN composite_risk_score >= 70 THEN 'HIGH RISK'
            WHEN composite_risk_score >= 40 THEN 'MEDIUM RISK' ELSE 'LOW RISK' END AS risk_category
FROM parts
