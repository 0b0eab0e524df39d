SELECT risk_category, count(*) AS driver_count FROM $driver_risk_scores GROUP BY risk_category
ORDER BY risk_category
