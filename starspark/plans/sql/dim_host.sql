-- Host dimension: distinct (slug, location) of the Games.
SELECT CAST(row_number() OVER (ORDER BY game_slug, game_location) AS INTEGER) AS host_id, game_slug, game_location
FROM (SELECT DISTINCT game_slug, game_location FROM games_hosts)
