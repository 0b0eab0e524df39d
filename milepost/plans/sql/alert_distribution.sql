SELECT dimension, label, count(*) AS driver_count
FROM (SELECT alert_level, direction, needs_attention::TEXT AS needs_attention FROM $fuel_warnings)
UNPIVOT (label FOR dimension IN (alert_level, direction, needs_attention))
GROUP BY dimension, label
