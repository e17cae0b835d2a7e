-- Country dimension: listed names, smallest region, code from medals, else life expectancy, else indicators.
WITH names AS (
  SELECT country_name, min(region) AS region FROM country_continents GROUP BY country_name
), m AS (
  SELECT country_name, min(country_3_letter_code) AS c FROM medal_results GROUP BY country_name
), l AS (
  SELECT entity AS country_name, min(country_3_letter_code) AS c FROM life_expectancy GROUP BY entity
), i AS (
  SELECT country_name, min(country_3_letter_code) AS c FROM country_indicators GROUP BY country_name
)
SELECT CAST(row_number() OVER (ORDER BY n.region ASC NULLS LAST, n.country_name) AS INTEGER) AS country_id,
       n.country_name, coalesce(m.c, l.c, i.c) AS country_code, n.region
FROM names n LEFT JOIN m USING (country_name) LEFT JOIN l USING (country_name) LEFT JOIN i USING (country_name)
