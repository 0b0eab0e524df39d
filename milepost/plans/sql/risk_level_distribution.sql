SELECT risk_level, driver_count, fleet_percent FROM $risk_summary WHERE risk_level <> 'ALL'
ORDER BY risk_level
