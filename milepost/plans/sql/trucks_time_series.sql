SELECT driverid, truckid, model, year_month, miles, gas, mpg, year, month
FROM $usage_history
WHERE miles > 0 AND gas > 0
