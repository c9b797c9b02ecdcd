WITH raw AS ({{csv_records}}),
rated AS ({{rated}}),
entries AS (
    SELECT
        movie_id, title, countries, rating_count_num::BIGINT AS n, rating_score_num AS rating,
        collect_count_num::DOUBLE AS collects
    FROM rated
),
by_country AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY rating DESC, n DESC, movie_id, title, collects) AS place
    FROM (SELECT *, unnest(string_split(countries, '/')) AS country FROM entries WHERE n >= 1000)
    QUALIFY place <= 3
)
SELECT
    'genre' AS report, (row_number() OVER (ORDER BY movie_count DESC, genre))::INTEGER AS position, genre AS label,
    NULL::VARCHAR AS title, movie_count AS n, avg_rating AS rating, avg_collect_count AS collects
FROM ({{genre_stats}})
QUALIFY position <= 10
UNION ALL
SELECT
    'year', (row_number() OVER (ORDER BY year_num DESC))::INTEGER AS position, year_num::VARCHAR,
    NULL, count(*), avg(rating_score_num), avg(collect_count_num)
FROM rated
WHERE year_num BETWEEN 1980 AND 2025
GROUP BY year_num
QUALIFY position <= 30
UNION ALL
SELECT
    'most_rated', (row_number() OVER (ORDER BY n DESC, movie_id, title, rating, collects))::INTEGER AS position,
    movie_id, title, n, rating, collects
FROM entries
WHERE n IS NOT NULL
QUALIFY position <= 10
UNION ALL
SELECT
    'country', (row_number() OVER (ORDER BY country, place))::INTEGER AS position, country, title, n, rating, collects
FROM by_country
QUALIFY position <= 60
