SELECT truckid, CASE WHEN sum(gas) > 0 THEN sum(miles) / sum(gas) END AS avg_mpg
FROM trucks_mg
WHERE truckid IS NOT NULL AND miles IS NOT NULL AND gas IS NOT NULL
GROUP BY truckid
