"""DuckDB statements of what the queries of the growing Olympic warehouse return, over the source tables as views."""

from starspark.plans.olympics_sql import MEDAL_LOOKUPS_SQL

_FACTS = f"""f AS (SELECT * FROM ({MEDAL_LOOKUPS_SQL}) WHERE country_id IS NOT NULL AND athlete_id IS NOT NULL
  AND event_id IS NOT NULL AND time_id IS NOT NULL AND host_id IS NOT NULL)"""

COUNTRY_NAME_CONFORMING_SQL = """
WITH listed AS (SELECT DISTINCT country_name AS name FROM country_continents),
m AS (SELECT country_name, country_code, count(*) AS medals FROM medal_results GROUP BY ALL)
SELECT country_name, country_code, coalesce(
         (SELECT arg_min(k.country_name, (-k.medals, k.country_name)) FROM m k
          WHERE k.country_code = m.country_code AND k.country_name IN (SELECT name FROM listed)),
         (SELECT min(name) FROM listed WHERE lower(trim(name)) = lower(trim(m.country_name)))) AS listed_name, medals
FROM m WHERE country_name NOT IN (SELECT name FROM listed)"""

COUNTRY_MEDALS_BY_GAMES_SQL = f"""
WITH {_FACTS}
SELECT region, country_name, game_season, f.year, count(*) AS medals, count(DISTINCT athlete_id) AS athletes,
       count(DISTINCT event_id) AS events,
       CASE WHEN count(DISTINCT game_location) = 1 AND count(game_location) = count(*) THEN min(game_location) END
         AS game_location
FROM f JOIN (SELECT DISTINCT game_slug AS slug_game, game_season FROM games_hosts) USING (slug_game) GROUP BY ALL"""

# Each member's first delivery (1: all Games but those of the latest year, 2: these) decides where it is numbered.
MEMBER_MEDALS_SQL = f"""
WITH {_FACTS},
latest AS (SELECT DISTINCT game_slug FROM games_hosts WHERE game_year = (SELECT max(game_year) FROM games_hosts)),
hosts AS (SELECT *, 1 + (game_slug IN (FROM latest) AND game_year = (SELECT max(game_year) FROM games_hosts))::INTEGER AS part
          FROM games_hosts),
medals AS (SELECT *, 1 + (slug_game IN (FROM latest))::INTEGER AS part,
                  CASE event_gender WHEN 'Men' THEN 'Male' WHEN 'Women' THEN 'Female' WHEN 'Mixed' THEN 'Mixed'
                       ELSE 'Team Event' END AS gender FROM medal_results),
members AS (
  SELECT 'dimtime' AS t, game_year::VARCHAR AS a, game_season AS b, game_year::VARCHAR AS x, game_season AS y, part FROM hosts
  UNION ALL SELECT 'dimhost', game_slug, game_location, game_slug, game_location, part FROM hosts
  UNION ALL SELECT 'dimevent', discipline_title, event_title, discipline_title, event_title, part FROM medals
  UNION ALL SELECT 'dimathlete', athlete_full_name, gender, gender, athlete_full_name, part FROM medals
  WHERE athlete_full_name <> '- -' AND NOT regexp_matches(athlete_full_name, '^-\\s')),
grown AS (SELECT t, a, b, min(part) AS delivery, row_number() OVER (PARTITION BY t ORDER BY min(part), x, y) AS k
          FROM members GROUP BY t, a, b, x, y),
won AS (
  SELECT 'dimtime' AS t, f.year::VARCHAR AS a, game_season AS b FROM f JOIN (SELECT DISTINCT game_slug AS slug_game, game_season
                                                                         FROM games_hosts) USING (slug_game)
  UNION ALL SELECT 'dimhost', slug_game, game_location FROM f
  UNION ALL SELECT 'dimevent', discipline_title, event_title FROM f
  UNION ALL SELECT 'dimathlete', athlete_full_name, gender FROM f)
SELECT t AS table_name, a || '|' || b AS member, k AS member_key, delivery,
       (SELECT count(*) FROM won WHERE won.t = grown.t AND won.a = grown.a AND won.b = grown.b) AS medals
FROM grown"""
