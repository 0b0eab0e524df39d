SELECT coalesce(s.risk_category, 'ALL') AS risk_category, count(*) AS driver_count,
       count(*) - count(composite_risk_score) AS unscored_count,
       avg(composite_risk_score) AS avg_risk, min(composite_risk_score) AS min_risk,
       max(composite_risk_score) AS max_risk, stddev_samp(composite_risk_score) AS stddev_risk
FROM $driver_risk_scores s
GROUP BY ROLLUP (s.risk_category)
ORDER BY risk_category
