-- Each film's version in each source. The table films is the source with a null file_id.
WITH raw AS (
    SELECT *, NULL::BIGINT AS file_id FROM films
    UNION ALL BY NAME
    SELECT * EXCLUDE (fields) FROM ({{csv_records}})
)
SELECT * EXCLUDE (file_id), file_id
FROM ({{blanked}})
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY movie_id, file_id
    ORDER BY
        title, original_title, year, rating_score, rating_count, collect_count, genres, countries, directors, summary
) = 1
