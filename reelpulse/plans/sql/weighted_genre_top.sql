WITH scored AS (
    SELECT
        movie_id, title, genres,
        (rating_count_num * rating_score_num + 1000 * avg(rating_score_num) OVER ()) / (rating_count_num + 1e3) AS score
    FROM ({{finitely_rated}})
    WHERE rating_count_num > 0
)
SELECT
    genre, (row_number() OVER (PARTITION BY genre ORDER BY score DESC, movie_id, title))::INTEGER AS rank_in_genre,
    movie_id, title, score
FROM (SELECT *, unnest(list_distinct(string_split(genres, '/'))) AS genre FROM scored)
QUALIFY rank_in_genre <= 10
