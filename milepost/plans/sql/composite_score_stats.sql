SELECT avg_risk, min_risk, max_risk, stddev_risk
FROM $composite_score_summary
WHERE risk_category = 'ALL'
