WITH raw AS (FROM films)
SELECT
    year_num, count(*) AS movie_count, avg(rating_score_num) AS avg_rating, avg(collect_count_num) AS avg_collect_count
FROM ({{rated}})
WHERE year_num BETWEEN 1980 AND 2025
GROUP BY year_num
