-- Medal rows with their five dimension keys looked up on full natural keys (NULL where a lookup misses).
WITH dc AS (
  SELECT row_number() OVER (ORDER BY region ASC NULLS LAST, country_name) AS country_id, country_name, region
  FROM (SELECT country_name, min(region) AS region FROM country_continents GROUP BY country_name)
), da AS (
  SELECT row_number() OVER (ORDER BY gender, full_name) AS athlete_id, full_name, gender FROM (
    SELECT DISTINCT athlete_full_name AS full_name,
           CASE event_gender WHEN 'Men' THEN 'Male' WHEN 'Women' THEN 'Female' WHEN 'Mixed' THEN 'Mixed'
                ELSE 'Team Event' END AS gender
    FROM medal_results
    WHERE athlete_full_name IS NOT NULL AND athlete_full_name <> '- -'
      AND NOT regexp_matches(athlete_full_name, '^-\s'))
), de AS (
  SELECT row_number() OVER (ORDER BY discipline_title, event_title) AS event_id, discipline_title, event_title
  FROM (SELECT DISTINCT discipline_title, event_title FROM medal_results)
), dt AS (
  SELECT row_number() OVER (ORDER BY game_year, game_season) AS time_id, game_year, game_season
  FROM (SELECT DISTINCT game_year, game_season FROM games_hosts)
), dh AS (
  SELECT row_number() OVER (ORDER BY game_slug, game_location) AS host_id, game_slug, game_location
  FROM (SELECT DISTINCT game_slug, game_location FROM games_hosts)
), m AS (
  SELECT *, CASE event_gender WHEN 'Men' THEN 'Male' WHEN 'Women' THEN 'Female' WHEN 'Mixed' THEN 'Mixed'
                ELSE 'Team Event' END AS g
  FROM medal_results
)
SELECT m.*, dc.country_id, dc.region, da.athlete_id, da.gender, de.event_id, dt.time_id, dt.game_year AS year,
       dh.host_id, dh.game_location
FROM m
LEFT JOIN dc ON dc.country_name = m.country_name
LEFT JOIN da ON da.full_name = m.athlete_full_name AND da.gender = m.g
LEFT JOIN de ON de.discipline_title = m.discipline_title AND de.event_title = m.event_title
LEFT JOIN games_hosts gh ON gh.game_slug = m.slug_game
LEFT JOIN dt ON dt.game_year = gh.game_year AND dt.game_season = gh.game_season
LEFT JOIN dh ON dh.game_slug = m.slug_game
