SELECT DISTINCT model, model_risky_events, model_penalty
FROM $comprehensive_risk
WHERE model IS NOT NULL
ORDER BY model_penalty DESC, model
