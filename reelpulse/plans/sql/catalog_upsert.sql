SELECT * FROM ({{source_versions}}) QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_id DESC) = 1
