WITH raw AS (FROM films),
records AS (FROM ({{blanked}}) WHERE movie_id IS NOT NULL),
counted AS (
    SELECT
        movie_id, count(*) AS row_count, count(DISTINCT records) AS versions,
        count(DISTINCT coalesce(COLUMNS(* EXCLUDE (movie_id)), '')) > 1
    FROM records
    GROUP BY movie_id
    HAVING row_count > 1
)
SELECT movie_id, row_count, versions, {{flagged_fields}} AS differing_fields FROM counted
