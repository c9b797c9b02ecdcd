WITH raw AS (FROM films)
SELECT
    count(*) AS before_rows,
    count(directors) AS after_rows,
    count(*) - count(directors) AS removed_rows,
    count(directors) FILTER (original_title IS NULL AND title IS NOT NULL) AS filled_original_title,
    count(directors) FILTER (summary IS NULL) AS filled_summary,
    count(directors) FILTER (genres IS NULL) AS filled_genres,
    count(directors) FILTER (countries IS NULL) AS filled_countries
FROM ({{blanked}})
