SELECT CASE WHEN grouping(model) = 1 THEN 'fleet' ELSE 'model' END AS scope, model,
       count(*) AS driver_count,
       CASE WHEN count(*) >= 3 AND count(DISTINCT risky_event_count) > 1
                 AND count(DISTINCT avg_mpg) > 1
            THEN round(corr(risky_event_count, avg_mpg), 4) + 0 END AS correlation
FROM $driver_risk JOIN $driver_mpg USING (driverid)
WHERE avg_mpg IS NOT NULL
GROUP BY ROLLUP (model)
HAVING grouping(model) = 1 OR model IS NOT NULL
