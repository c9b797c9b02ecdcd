WITH raw AS (
    SELECT * FROM ({{source_versions}}) QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_id DESC) = 1
),
rated AS ({{rated}}),
entries AS (
    SELECT
        movie_id, countries, rating_count_num::BIGINT AS n, rating_score_num AS rating,
        collect_count_num::DOUBLE AS collects
    FROM rated
)
SELECT
    'genre' AS report, genre AS label, 1 AS position, NULL::VARCHAR AS movie_id, movie_count AS n, avg_rating AS rating,
    avg_collect_count AS collects
FROM ({{genre_stats}})
UNION ALL
SELECT 'year', year_num::VARCHAR, 1, NULL, count(*), avg(rating_score_num), avg(collect_count_num)
FROM rated
WHERE year_num BETWEEN 1980 AND 2025
GROUP BY year_num
UNION ALL
SELECT
    'country', country, (row_number() OVER (PARTITION BY country ORDER BY rating DESC, n DESC, movie_id))::INTEGER AS place,
    movie_id, n, rating, collects
FROM (SELECT *, unnest(string_split(countries, '/')) AS country FROM entries WHERE n >= 1000)
QUALIFY place <= 3
UNION ALL
SELECT 'most_rated', '', (row_number() OVER (ORDER BY n DESC, movie_id))::INTEGER AS place, movie_id, n, rating, collects
FROM entries
WHERE n IS NOT NULL
QUALIFY place <= 10
