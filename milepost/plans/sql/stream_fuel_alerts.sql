SELECT driverid, total_miles, total_gas, avg_mpg, z_score_personal, alert_level, direction
FROM $fuel_warnings
