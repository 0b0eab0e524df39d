SELECT risk_level, risk_category, count(*) AS driver_count,
       count(*) FILTER (risk_factor IS NULL OR composite_risk_score IS NULL) AS unscored_count,
       avg(risk_factor) AS avg_risk_factor, avg(composite_risk_score) AS avg_composite_score
FROM $comprehensive_risk JOIN $driver_risk_scores USING (driverid)
GROUP BY risk_level, risk_category
