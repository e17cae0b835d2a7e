-- Event dimension: distinct (discipline, event title).
SELECT CAST(row_number() OVER (ORDER BY discipline_title, event_title) AS INTEGER) AS event_id,
       discipline_title AS discipline, event_title
FROM (SELECT DISTINCT discipline_title, event_title FROM medal_results)
