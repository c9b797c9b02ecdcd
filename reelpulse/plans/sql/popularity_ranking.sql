WITH raw AS (FROM films)
SELECT
    row_number() OVER (ORDER BY rating_count_num DESC, movie_id, title) AS position, movie_id, title, rating_count_num
FROM ({{rated}})
WHERE rating_count_num IS NOT NULL
