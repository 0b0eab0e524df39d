WITH drivers AS (
  SELECT driverid, composite_risk_score, risk_category, primary_city
  FROM $driver_risk_scores LEFT JOIN $primary_city USING (driverid)
  WHERE composite_risk_score IS NOT NULL
),
learners AS (
  SELECT *, row_number() OVER (
              PARTITION BY primary_city ORDER BY composite_risk_score DESC, driverid) AS turn
  FROM drivers
  WHERE risk_category <> 'LOW RISK'
),
mentors AS (
  SELECT primary_city, driverid AS mentor_id, composite_risk_score AS mentor_score,
         row_number() OVER (
           PARTITION BY primary_city ORDER BY composite_risk_score, driverid) AS turn
  FROM drivers
  WHERE risk_category = 'LOW RISK'
)
SELECT * EXCLUDE (turn) FROM learners LEFT JOIN mentors USING (primary_city, turn)
