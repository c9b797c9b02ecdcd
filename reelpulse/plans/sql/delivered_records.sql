SELECT * EXCLUDE (file_id, fields) FROM ({{csv_records}})
