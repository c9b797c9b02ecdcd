WITH raw AS (FROM films),
cells AS (
    SELECT
        unnest(['year', 'rating_score', 'rating_count', 'collect_count']) AS field,
        unnest([year, rating_score, rating_count, collect_count]) AS cell,
        unnest([year_num, rating_score_num, rating_count_num, collect_count_num]) AS number
    FROM ({{typed}})
)
SELECT
    fields.field,
    count(cells.field) - count(cell) AS blank_cells,
    count(number) AS readable_cells,
    count(cell) - count(number) AS lost_cells,
    count(*) FILTER (number <> TRY_CAST(cell AS DOUBLE)) AS cut_cells,
    (
        SELECT cell FROM cells AS lost
        WHERE lost.field = fields.field AND cell IS NOT NULL AND number IS NULL
        GROUP BY cell ORDER BY count(*) DESC, cell LIMIT 1
    ) AS top_lost_text
FROM (VALUES ('year'), ('rating_score'), ('rating_count'), ('collect_count')) AS fields (field)
LEFT JOIN cells ON cells.field = fields.field
GROUP BY fields.field
