WITH compared AS (
    SELECT
        file_id, movie_id, row_number() OVER sources = 1 AS is_new,
        COLUMNS(* EXCLUDE (movie_id, file_id)) IS DISTINCT FROM lag(COLUMNS(* EXCLUDE (movie_id, file_id))) OVER sources
    FROM ({{source_versions}})
    WINDOW sources AS (PARTITION BY movie_id ORDER BY file_id NULLS FIRST)
)
SELECT
    file_id, movie_id, CASE WHEN is_new THEN 'new' WHEN fields = '' THEN 'same' ELSE 'changed' END AS change_type,
    CASE WHEN is_new THEN '' ELSE fields END AS changed_fields
FROM (SELECT *, {{flagged_fields}} AS fields FROM compared)
WHERE file_id IS NOT NULL
