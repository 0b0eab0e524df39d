WITH RECURSIVE passes (driverid, removed_values, rounds, kept) AS (
  SELECT driverid, 0::BIGINT, 0, list(mpg)
  FROM $usage_history
  WHERE driverid IS NOT NULL AND mpg IS NOT NULL
  GROUP BY driverid
  UNION ALL
  SELECT driverid, removed_values + len(kept) - len(inside), rounds + 1, inside
  FROM (
    SELECT *, [mpg FOR mpg IN kept IF abs(mpg - mean) < 2.5 * std] AS inside
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS std FROM passes)
    WHERE std > 0.000001
  )
  WHERE len(inside) < len(kept)
)
SELECT driverid, len(kept) AS kept_values, removed_values, rounds, list_avg(kept) AS trimmed_mean,
       CASE WHEN list_stddev_samp(kept) <= 0.000001 THEN 0 ELSE list_stddev_samp(kept) END
         AS trimmed_std
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY driverid)
