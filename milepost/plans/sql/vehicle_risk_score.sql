WITH models AS (
  SELECT model,
         trunc(risky_event_count / nullif(max(risky_event_count) OVER (), 0) * 100)::INT
           AS vehicle_risk_score
  FROM $model_risk
)
SELECT * FROM $roster LEFT JOIN models USING (model)
