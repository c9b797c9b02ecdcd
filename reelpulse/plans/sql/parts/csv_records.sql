-- The records of the CSV files, with their file and their number of fields.
SELECT
    file_id, len(cells) AS fields,
    cells[1] AS movie_id, cells[2] AS title, cells[3] AS original_title, cells[4] AS year,
    cells[5] AS rating_score, cells[6] AS rating_count, cells[7] AS collect_count,
    cells[8] AS genres, cells[9] AS countries, cells[10] AS directors, cells[11] AS summary
FROM (
    SELECT
        file_id,
        [
            nullif(CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)
        ] AS cells
    FROM (SELECT file_id, unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS line FROM film_files)
)
