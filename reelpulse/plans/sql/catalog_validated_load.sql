WITH raw AS ({{csv_records}}),
judged AS (
    SELECT
        file_id,
        CASE WHEN fields <> 11 THEN 'bad_shape'
            WHEN directors IS NULL THEN 'no_director'
            WHEN list_count([year, rating_score, rating_count, collect_count])
                > list_count([year_num, rating_score_num, rating_count_num, collect_count_num]) THEN 'bad_number'
            ELSE 'accepted' END AS verdict
    FROM ({{typed}})
)
SELECT
    file_id, count(verdict) AS records,
    count(*) FILTER (verdict = 'accepted') AS accepted, count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
    count(*) FILTER (verdict = 'no_director') AS no_director, count(*) FILTER (verdict = 'bad_number') AS bad_number
FROM film_files
LEFT JOIN judged USING (file_id)
GROUP BY file_id
