WITH raw AS (FROM films)
SELECT
    (row_number() OVER (
        ORDER BY rating_count_num DESC, movie_id, title, year_num, rating_score_num, collect_count_num
    ))::INTEGER AS position,
    movie_id, title, year_num, rating_score_num, rating_count_num, collect_count_num
FROM ({{rated}})
WHERE rating_count_num IS NOT NULL
QUALIFY position <= 10
