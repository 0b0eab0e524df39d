SELECT year, avg(fleet_mpg) AS avg_yearly_mpg,
       sum(total_miles)::BIGINT AS total_yearly_miles, sum(total_gas)::BIGINT AS total_yearly_gas
FROM $fleet_monthly
GROUP BY year
ORDER BY year
