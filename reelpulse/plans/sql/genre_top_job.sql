WITH raw AS ({{csv_records}})
SELECT * FROM ({{largest_genres}})
