-- The ten largest genres of the relation raw, titled or not.
SELECT
    genre, count(*) AS movie_count, avg(rating_score_num) AS avg_rating,
    avg(TRY_CAST(collect_count AS DOUBLE)) AS avg_collect_count
FROM (SELECT *, unnest(string_split(genres, '/')) AS genre FROM ({{typed}}) WHERE rating_score_num IS NOT NULL)
GROUP BY genre
ORDER BY movie_count DESC, genre
LIMIT 10
