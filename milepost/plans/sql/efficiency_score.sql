SELECT driverid,
       trunc((max(avg_mpg) OVER () - avg_mpg)
             / nullif(max(avg_mpg) OVER () - min(avg_mpg) OVER (), 0) * 100)::INT
         AS efficiency_score,
       avg_mpg
FROM $driver_mpg
