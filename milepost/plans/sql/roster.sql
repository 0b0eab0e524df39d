-- Each rostered driver once, with the smallest of their models.
SELECT driverid, min(model) AS model FROM trucks WHERE driverid IS NOT NULL GROUP BY driverid
