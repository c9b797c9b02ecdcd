WITH marked AS (
    SELECT CASE WHEN COLUMNS(*) NOT IN (
        '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
        '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN COLUMNS(*) END
    FROM films
),
entries AS (
    SELECT
        movie_id, unnest(string_split(genres, '/')) AS genre,
        nullif(TRY_CAST(rating_score AS DOUBLE), 'NaN'::DOUBLE) AS rating,
        nullif(TRY_CAST(collect_count AS DOUBLE), 'NaN'::DOUBLE) AS collectors
    FROM marked
)
SELECT genre, count(movie_id) AS movie_count, avg(rating) AS avg_rating, avg(collectors) AS avg_collect_count
FROM entries
WHERE rating IS NOT NULL
GROUP BY genre
ORDER BY movie_count DESC, genre
LIMIT 10
