SELECT driverid,
       trunc(geo_risky_events / max(geo_risky_events) OVER () * 100)::INT AS geo_risk_score,
       geo_risky_events, risky_cities_count
FROM $driver_geo_exposure
