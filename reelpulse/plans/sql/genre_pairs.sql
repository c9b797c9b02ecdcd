WITH used AS (
    SELECT list_distinct(string_split(genres, '/')) AS genres, rating_score_num AS rating
    FROM ({{finitely_rated}})
    WHERE genres IS NOT NULL
),
sizes AS (SELECT genre, count(*) AS size FROM used, unnest(genres) AS g (genre) GROUP BY genre),
together AS (
    SELECT genre_a, genre_b, count(*) AS movie_count, avg(rating) AS avg_rating
    FROM used, unnest(genres) AS a (genre_a), unnest(genres) AS b (genre_b)
    WHERE genre_a < genre_b
    GROUP BY genre_a, genre_b
)
SELECT together.*, movie_count * (SELECT count(*) FROM used) / (a.size * b.size) AS lift
FROM together
JOIN sizes AS a ON a.genre = genre_a
JOIN sizes AS b ON b.genre = genre_b
