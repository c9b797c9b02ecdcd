WITH raw AS (FROM films)
SELECT
    country,
    (row_number() OVER (
        PARTITION BY country ORDER BY rating_score_num DESC, rating_count_num DESC, movie_id, title, year_num
    ))::INTEGER AS rank_in_country,
    title, year_num, rating_score_num, rating_count_num
FROM (SELECT *, unnest(string_split(countries, '/')) AS country FROM ({{rated}}) WHERE rating_count_num >= 1000)
QUALIFY rank_in_country <= 3
