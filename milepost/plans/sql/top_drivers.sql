WITH entries AS (
  SELECT *,
         unnest(['risky_event_count', 'fuel_penalty', 'risk_factor', 'abs_z_score']) AS ranked_by,
         unnest([risky_event_count, fuel_penalty, risk_factor, abs(z_score_personal)]) AS measure
  FROM $comprehensive_risk
)
SELECT ranked_by,
       row_number() OVER (PARTITION BY ranked_by ORDER BY measure DESC, driverid)::INT AS place,
       driverid, risky_event_count, z_score_personal, base_event_risk, fuel_penalty, model_penalty,
       base_event_risk + fuel_penalty + model_penalty AS risk_factor_raw, risk_factor
FROM entries
WHERE measure IS NOT NULL
QUALIFY place <= CASE ranked_by WHEN 'abs_z_score' THEN 1 ELSE 5 END
