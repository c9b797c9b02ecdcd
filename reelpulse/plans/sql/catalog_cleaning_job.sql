WITH raw AS (SELECT * EXCLUDE (file_id, fields) FROM ({{csv_records}}))
SELECT * FROM ({{cleaned}})
