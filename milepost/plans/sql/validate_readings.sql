WITH dated AS (
  SELECT *,
         CASE WHEN regexp_full_match(reading_date, ' *\d\d?/\d\d?/(19|[2-9]\d)\d\d *')
              THEN try_strptime(trim(reading_date, ' '), '%d/%m/%Y')::DATE END AS read_on
  FROM trucks_mg
)
SELECT *, count(*) AS copies,
       CASE WHEN driverid IS NULL OR truckid IS NULL THEN 'no_id'
            WHEN read_on IS NULL THEN 'bad_date'
            WHEN miles IS NULL OR gas IS NULL THEN 'no_figures'
            WHEN miles <= 0 OR gas <= 0 THEN 'not_positive' ELSE 'ok' END AS status
FROM dated
GROUP BY ALL
