"""DuckDB statements of what the medal tables and careers return, over the source tables as views."""

GAMES_MEDAL_TABLE_SQL = """
WITH r AS (SELECT * FROM medal_results WHERE medal_type IN ('GOLD', 'SILVER', 'BRONZE')),
m AS (SELECT DISTINCT slug_game, discipline_title, event_title, event_gender, medal_type, country_code, participant_type,
             participant_title,
             CASE WHEN participant_type IS DISTINCT FROM 'GameTeam' THEN athlete_full_name END AS athlete,
             CASE WHEN participant_type IS DISTINCT FROM 'GameTeam' THEN athlete_url END AS url FROM r),
t AS (SELECT slug_game, country_code, count(*) FILTER (medal_type = 'GOLD') AS gold,
             count(*) FILTER (medal_type = 'SILVER') AS silver, count(*) FILTER (medal_type = 'BRONZE') AS bronze
      FROM m GROUP BY ALL)
SELECT slug_game, country_code,
       (SELECT min(country_name) FROM r WHERE r.slug_game = t.slug_game AND r.country_code = t.country_code) AS country_name,
       gold, silver, bronze, gold + silver + bronze AS total,
       1 + (SELECT count(*) FROM t o WHERE o.slug_game = t.slug_game AND (o.gold > t.gold OR o.gold = t.gold AND
            (o.silver > t.silver OR o.silver = t.silver AND o.bronze > t.bronze))) AS medal_rank
FROM t"""

ATHLETE_CAREERS_SQL = r"""
WITH r AS (SELECT *, CASE WHEN athlete_full_name <> '- -' AND NOT regexp_matches(athlete_full_name, '^-\s')
                          THEN athlete_full_name END AS name,
                  {'game': slug_game, 'discipline': discipline_title, 'event': event_title, 'gender': event_gender} AS medal
           FROM medal_results),
u AS (SELECT name, min(athlete_url) AS url FROM r GROUP BY name HAVING count(DISTINCT athlete_url) = 1),
p AS (SELECT r.*, coalesce(athlete_url, u.url) AS url FROM r LEFT JOIN u ON r.name = u.name)
SELECT url AS athlete_url, min(name) AS full_name, count(DISTINCT medal) FILTER (medal_type = 'GOLD') AS gold,
       count(DISTINCT medal) FILTER (medal_type = 'SILVER') AS silver,
       count(DISTINCT medal) FILTER (medal_type = 'BRONZE') AS bronze, count(DISTINCT slug_game) AS games,
       min(TRY_CAST(regexp_extract(slug_game, '-([0-9]{4})$', 1) AS INTEGER)) AS first_year,
       max(TRY_CAST(regexp_extract(slug_game, '-([0-9]{4})$', 1) AS INTEGER)) AS last_year
FROM p WHERE url IS NOT NULL OR name IS NOT NULL GROUP BY url, CASE WHEN url IS NULL THEN name END"""
