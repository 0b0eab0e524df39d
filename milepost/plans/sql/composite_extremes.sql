WITH entries AS (
  SELECT *, unnest(['highest', 'lowest']) AS extreme,
         unnest([-composite_risk_score, composite_risk_score]) AS measure
  FROM $driver_risk_scores
)
SELECT extreme,
       row_number() OVER (PARTITION BY extreme ORDER BY measure NULLS LAST, driverid)::INT AS place,
       driverid, model, behavior_score, efficiency_score, geo_risk_score, vehicle_risk_score,
       composite_risk_score, risk_category
FROM entries
QUALIFY place <= 10
