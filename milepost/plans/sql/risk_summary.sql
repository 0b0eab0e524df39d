SELECT coalesce(r.risk_level, 'ALL') AS risk_level, count(*) AS driver_count,
       count(*) / nullif(max(count(*)) OVER (), 0) * 100 AS fleet_percent,
       count(*) FILTER (high_risk_flag) AS high_risk_count,
       count(*) FILTER (fuel_alert) AS fuel_alert_count,
       count(*) FILTER (dual_concern) AS dual_concern_count,
       avg(risk_factor) AS avg_risk_factor, max(risk_factor) AS max_risk_factor
FROM $comprehensive_risk r
GROUP BY ROLLUP (r.risk_level)
ORDER BY risk_level
