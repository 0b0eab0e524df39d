WITH RECURSIVE placed AS (
  SELECT *, floor(latitude * 50)::INT AS y, floor(longitude * 50)::INT AS x
  FROM $risky_events
  WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),
hot AS (SELECT y, x FROM placed GROUP BY y, x HAVING count(*) >= 2),
around AS (
  SELECT y, x, near_y, unnest([x - 1, x, x + 1]) AS near_x
  FROM (SELECT y, x, unnest([y - 1, y, y + 1]) AS near_y FROM hot)
),
reached (from_y, from_x, y, x) AS (
  SELECT y, x, y, x FROM hot
  UNION
  SELECT from_y, from_x, a.y, a.x FROM reached r JOIN around a ON near_y = r.y AND near_x = r.x
),
zones AS (SELECT y, x, min([from_y, from_x]) AS corner FROM reached GROUP BY y, x)
SELECT corner[1] AS cell_y, corner[2] AS cell_x, count(DISTINCT [y, x]) AS cells,
       count(*) AS risky_events, count(DISTINCT driverid) AS drivers,
       avg(latitude) AS center_latitude, avg(longitude) AS center_longitude
FROM placed JOIN zones USING (y, x)
GROUP BY corner
