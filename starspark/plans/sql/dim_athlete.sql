-- Athlete dimension: distinct (name, derived gender), placeholder and missing names removed.
WITH a AS (
  SELECT DISTINCT athlete_full_name AS full_name,
         CASE event_gender WHEN 'Men' THEN 'Male' WHEN 'Women' THEN 'Female' WHEN 'Mixed' THEN 'Mixed'
              ELSE 'Team Event' END AS gender
  FROM medal_results
  WHERE athlete_full_name IS NOT NULL AND athlete_full_name <> '- -'
    AND NOT regexp_matches(athlete_full_name, '^-\s')
)
SELECT CAST(row_number() OVER (ORDER BY gender, full_name) AS INTEGER) AS athlete_id, full_name, gender FROM a
