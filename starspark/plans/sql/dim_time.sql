-- Time dimension: distinct (year, season) of the Games, keyed by year then season.
SELECT CAST(row_number() OVER (ORDER BY game_year, game_season) AS INTEGER) AS time_id, game_year AS year, game_season
FROM (SELECT DISTINCT game_year, game_season FROM games_hosts)
