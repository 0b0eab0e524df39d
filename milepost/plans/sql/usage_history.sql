WITH cells AS (
  SELECT *
  FROM (SELECT row_number() OVER () AS roster_row, * FROM trucks)
  UNPIVOT INCLUDE NULLS (figure FOR heading IN (COLUMNS('_(miles|gas)')))
),
months AS (
  SELECT roster_row, driverid, truckid, model,
         strptime(heading[1:3] || '20' || heading[4:5], '%b%Y')::DATE AS date,
         max(figure) FILTER (heading[7:] = 'miles') AS miles,
         max(figure) FILTER (heading[7:] = 'gas') AS gas
  FROM cells
  GROUP BY ALL
)
SELECT driverid, truckid, model, strftime(date, '%Y-%m') AS year_month, date,
       year(date)::INT AS year, month(date)::INT AS month, quarter(date)::INT AS quarter,
       miles, gas, CASE WHEN gas > 0 THEN miles / gas END AS mpg
FROM months
