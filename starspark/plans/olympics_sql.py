"""DuckDB statements of what the Olympic queries return, over the source tables as views.

Tests compare each query with its statement. The statements spell out the lookups directly, independent of how the
Spark jobs compute them.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


DIM_COUNTRY_SQL = _read("dim_country")
DIM_TIME_SQL = _read("dim_time")
DIM_ATHLETE_SQL = _read("dim_athlete")
DIM_EVENT_SQL = _read("dim_event")
DIM_HOST_SQL = _read("dim_host")
# Every medal row with its five keys (NULL where a lookup misses) and the attributes the questions use.
MEDAL_LOOKUPS_SQL = _read("medal_facts")
_FACTS = (f"WITH looked AS ({MEDAL_LOOKUPS_SQL}), f AS (SELECT * FROM looked WHERE country_id IS NOT NULL "
          "AND athlete_id IS NOT NULL AND event_id IS NOT NULL AND time_id IS NOT NULL AND host_id IS NOT NULL) ")

FACT_MEDAL_WINS_SQL = _FACTS + "SELECT country_id, athlete_id, event_id, time_id, host_id, medal_type FROM f"

MEDAL_FACT_REJECTS_SQL = (
    f"WITH looked AS ({MEDAL_LOOKUPS_SQL}) SELECT discipline_title, slug_game, event_title, event_gender, "
    "athlete_full_name, country_name, medal_type, CASE WHEN country_id IS NULL THEN 'country' "
    "WHEN athlete_id IS NULL THEN 'athlete' WHEN event_id IS NULL THEN 'event' ELSE 'games' END AS reason "
    "FROM looked WHERE country_id IS NULL OR athlete_id IS NULL OR event_id IS NULL OR time_id IS NULL "
    "OR host_id IS NULL")

TOP_COUNTRY_BY_DISCIPLINE_SQL = _FACTS + """,
c AS (SELECT discipline_title AS discipline, country_name, count(*) AS n FROM f GROUP BY 1, 2)
SELECT discipline, sum(n)::BIGINT AS medals, arg_min(country_name, (-n, country_name)) AS top_country,
       max(n)::BIGINT AS top_country_medals
FROM c GROUP BY discipline"""

TOP_DISCIPLINE_BY_REGION_SQL = _FACTS + """,
c AS (SELECT region, discipline_title AS discipline, count(*) AS n FROM f GROUP BY 1, 2)
SELECT region, sum(n)::BIGINT AS medals, arg_min(discipline, (-n, discipline)) AS top_discipline,
       max(n)::BIGINT AS top_discipline_medals
FROM c GROUP BY region"""

COUNTRY_RANKING_SQL = _FACTS + """,
c AS (SELECT country_name, count(*) AS medals FROM f WHERE discipline_title = 'Athletics' GROUP BY 1)
SELECT country_name, medals, CAST(rank() OVER (ORDER BY medals DESC) AS INTEGER) AS medal_rank FROM c"""

DISCIPLINE_RANKING_SQL = _FACTS + """,
c AS (SELECT discipline_title AS discipline, count(*) AS medals FROM f WHERE region = 'Europe' GROUP BY 1)
SELECT discipline, medals, CAST(rank() OVER (ORDER BY medals DESC) AS INTEGER) AS medal_rank FROM c"""

GENDER_MIX_LATEST_GAMES_SQL = _FACTS + """,
a AS (SELECT * FROM f WHERE discipline_title = 'Athletics'),
y AS (SELECT DISTINCT year FROM a ORDER BY year DESC LIMIT 3)
SELECT year, gender, count(*) AS medals FROM a WHERE year IN (SELECT year FROM y) GROUP BY 1, 2"""

REGION_TREND_SQL = _FACTS + """
SELECT year, count(*) AS medals FROM f WHERE region = 'Europe' AND discipline_title = 'Athletics' GROUP BY 1"""

HOSTING_IMPACT_COUNTRY_SQL = _FACTS + """,
t AS (SELECT slug_game AS game_slug, country_name, count(*) AS tally FROM f GROUP BY 1, 2),
o AS (SELECT country_name, sum(tally) AS overall FROM t GROUP BY 1),
i AS (SELECT t.game_slug, t.country_name, t.tally, o.overall::BIGINT AS overall,
             (t.tally - (o.overall - t.tally))::BIGINT AS impact FROM t JOIN o USING (country_name))
SELECT * FROM i WHERE (SELECT count(*) FROM i AS j WHERE j.impact > i.impact) < 5"""

HOSTING_IMPACT_REGION_SQL = _FACTS + """
SELECT region, count(*) FILTER (WHERE game_location = country_name) AS host_medals,
       count(*) FILTER (WHERE NOT coalesce(game_location = country_name, false)) AS other_medals,
       abs(count(*) FILTER (WHERE game_location = country_name)
           - count(*) FILTER (WHERE NOT coalesce(game_location = country_name, false))) AS difference
FROM f GROUP BY region"""

MOST_VERSATILE_ATHLETE_SQL = _FACTS + """,
a AS (SELECT athlete_id, athlete_full_name AS full_name, gender, count(DISTINCT event_id) AS events
      FROM f WHERE gender <> 'Team Event' GROUP BY 1, 2, 3)
SELECT CAST(athlete_id AS INTEGER), full_name, gender, events FROM a WHERE events = (SELECT max(events) FROM a)"""

MEDAL_ROLLUP_SQL = _FACTS + """
SELECT CAST(3 - grouping(region) - grouping(country_name) - grouping(medal_type) AS INTEGER) AS level,
       region, country_name, medal_type, count(*) AS medals
FROM f GROUP BY ROLLUP (region, country_name, medal_type)"""

MEDAL_SCOPED_DISTINCT_SQL = _FACTS + """,
c AS (SELECT region, country_name, count(*) AS total FROM f GROUP BY 1, 2)
SELECT region, count(DISTINCT total) AS distinct_totals, count(*) AS countries FROM c GROUP BY region"""

UNMAPPED_VALUES_SQL = """
SELECT 'country' AS mapping, country_name AS value, count(*) AS rows FROM medal_results
WHERE country_name NOT IN (SELECT country_name FROM country_continents WHERE country_name IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'games', slug_game, count(*) FROM medal_results
WHERE slug_game NOT IN (SELECT game_slug FROM games_hosts) GROUP BY 2
UNION ALL
SELECT 'gender', event_gender, count(*) FROM medal_results
WHERE event_gender NOT IN ('Men', 'Women', 'Mixed') GROUP BY 2"""

MEDAL_TALLY_SQL = "SELECT country_name, medal_type, count(*) AS medals FROM medal_results GROUP BY 1, 2"

OLYMPICS_WAREHOUSE_BUILD_SQL = f"""
SELECT 'dimcountry' AS table_name, count(*) AS row_count FROM ({DIM_COUNTRY_SQL})
UNION ALL SELECT 'dimtime', count(*) FROM ({DIM_TIME_SQL})
UNION ALL SELECT 'dimathlete', count(*) FROM ({DIM_ATHLETE_SQL})
UNION ALL SELECT 'dimevent', count(*) FROM ({DIM_EVENT_SQL})
UNION ALL SELECT 'dimhost', count(*) FROM ({DIM_HOST_SQL})
UNION ALL SELECT 'factmedalwins', count(*) FROM ({FACT_MEDAL_WINS_SQL})"""

OLYMPICS_STAGE_SOURCES_SQL = """
SELECT 'medal_results' AS table_name,
       count(*) FILTER (WHERE discipline_title IS NOT NULL AND slug_game IS NOT NULL) AS rows_loaded,
       count(*) FILTER (WHERE discipline_title IS NULL OR slug_game IS NULL) AS rows_rejected FROM medal_results
UNION ALL SELECT 'games_hosts', count(*) FILTER (WHERE game_slug IS NOT NULL),
       count(*) FILTER (WHERE game_slug IS NULL) FROM games_hosts
UNION ALL SELECT 'country_continents', count(*) FILTER (WHERE country_name IS NOT NULL AND country_name <> ''),
       count(*) FILTER (WHERE country_name IS NULL OR country_name = '') FROM country_continents
UNION ALL SELECT 'country_indicators',
       count(*) FILTER (WHERE time IS NOT NULL AND country_name IS NOT NULL AND country_name <> ''),
       count(*) FILTER (WHERE time IS NULL OR country_name IS NULL OR country_name = '') FROM country_indicators
UNION ALL SELECT 'life_expectancy', count(*) FILTER (WHERE entity IS NOT NULL AND entity <> '' AND year IS NOT NULL),
       count(*) FILTER (WHERE entity IS NULL OR entity = '' OR year IS NULL) FROM life_expectancy"""
