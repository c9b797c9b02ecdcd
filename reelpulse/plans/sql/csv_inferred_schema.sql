WITH header AS (
    SELECT unnest(names) AS field, generate_subscripts(names, 1)::INTEGER AS position
    FROM (SELECT [
        'movie_id', 'title', 'original_title', 'year', 'rating_score', 'rating_count', 'collect_count',
        'genres', 'countries', 'directors', 'summary'
    ] AS names)
),
trimmed AS (SELECT trim(COLUMNS(* EXCLUDE (file_id, fields)), ' ') FROM ({{csv_records}})),
cells AS (
    SELECT
        name AS field,
        CASE WHEN value = '' THEN 'blank'
            WHEN regexp_full_match(value, '[+-]?\d+') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'integer'
            WHEN NOT contains(value, '_') AND TRY_CAST(value AS DOUBLE) IS NOT NULL THEN 'decimal'
            ELSE 'text' END AS class
    FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM trimmed) ON COLUMNS(*))
),
counts AS (
    SELECT
        field, position,
        count(*) FILTER (class = 'blank') AS blank_cells, count(*) FILTER (class = 'integer') AS integer_cells,
        count(*) FILTER (class = 'decimal') AS decimal_cells, count(*) FILTER (class = 'text') AS text_cells
    FROM header
    LEFT JOIN cells USING (field)
    GROUP BY field, position
)
SELECT
    field, position,
    CASE WHEN text_cells > 0 OR integer_cells + decimal_cells = 0 THEN 'string'
        WHEN decimal_cells > 0 THEN 'double' ELSE 'bigint' END AS inferred_type,
    blank_cells, integer_cells, decimal_cells, text_cells
FROM counts
