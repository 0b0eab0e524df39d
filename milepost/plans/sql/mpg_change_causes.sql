WITH units AS (
  SELECT [driverid, truckid, model] AS unit, year, sum(miles) / sum(gas) AS v,
         sum(gas) / sum(sum(gas)) OVER (PARTITION BY year) AS s
  FROM $trucks_time_series GROUP BY driverid, truckid, model, year
),
fleet AS (SELECT year, sum(miles) / sum(gas) AS mpg FROM $trucks_time_series GROUP BY year),
pairs AS (
  SELECT coalesce(b.year, a.year + 1) AS year, coalesce(a.unit, b.unit)[3] AS model,
         a.v AS v0, a.s AS s0, b.v AS v1, b.s AS s1
  FROM units a FULL JOIN units b ON a.unit IS NOT DISTINCT FROM b.unit AND a.year + 1 = b.year
)
SELECT pairs.year, model,
       coalesce(sum((s0 + s1) / 2 * (v1 - v0)), 0) AS efficiency_effect,
       coalesce(sum((s1 - s0) * ((v0 + v1) / 2 - f0.mpg)), 0) AS mix_effect,
       coalesce(sum(s1 * (v1 - f0.mpg)) FILTER (v0 IS NULL), 0) AS joiner_effect,
       coalesce(sum(s0 * (f0.mpg - v0)) FILTER (v1 IS NULL), 0) AS leaver_effect,
       f1.mpg - f0.mpg AS fleet_change
FROM pairs JOIN fleet f1 ON f1.year = pairs.year JOIN fleet f0 ON f0.year = pairs.year - 1
GROUP BY ALL
