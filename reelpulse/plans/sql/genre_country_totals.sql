WITH used AS (
    SELECT
        list_distinct(string_split(genres, '/')) AS genres, list_distinct(string_split(countries, '/')) AS countries,
        rating_score_num AS rating
    FROM ({{finitely_rated}})
    WHERE genres IS NOT NULL AND countries IS NOT NULL
)
SELECT 'both' AS grain, genre, country, count(*) AS movie_count, avg(rating) AS avg_rating
FROM used, unnest(genres) AS g (genre), unnest(countries) AS c (country)
GROUP BY genre, country
UNION ALL
SELECT 'genre', genre, '*', count(*), avg(rating) FROM used, unnest(genres) AS g (genre) GROUP BY genre
UNION ALL
SELECT 'country', '*', country, count(*), avg(rating) FROM used, unnest(countries) AS c (country) GROUP BY country
UNION ALL
SELECT 'all', '*', '*', count(*), avg(rating) FROM used
