SELECT year_month, fleet_mpg, total_miles, total_gas,
       lag(fleet_mpg, 1) OVER in_order AS mpg_lag1,
       lag(fleet_mpg, 2) OVER in_order AS mpg_lag2,
       lag(fleet_mpg, 3) OVER in_order AS mpg_lag3,
       lag(total_miles) OVER in_order AS miles_lag1, lag(total_gas) OVER in_order AS gas_lag1,
       month::DOUBLE AS month_num, quarter::DOUBLE AS quarter_num, active_drivers,
       CASE WHEN year < 2013 THEN 'train' ELSE 'test' END AS split
FROM $fleet_monthly
WINDOW in_order AS (ORDER BY date)
QUALIFY row_number() OVER in_order > 3 AND mpg_stddev IS NOT NULL
