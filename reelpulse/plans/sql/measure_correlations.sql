WITH raw AS (FROM films),
fields (place, field) AS (VALUES (1, 'year'), (2, 'rating_score'), (3, 'rating_count'), (4, 'collect_count')),
pairs AS (
    SELECT a.field AS field_a, b.field AS field_b, a.place AS place_a, b.place AS place_b
    FROM fields AS a
    JOIN fields AS b ON a.place < b.place
),
points AS (
    SELECT field_a, field_b, numbers[place_a] AS a, numbers[place_b] AS b
    FROM (SELECT [year_num, rating_score_num, rating_count_num, collect_count_num] AS numbers FROM ({{cleaned}}))
    JOIN pairs ON isfinite(numbers[place_a]) AND isfinite(numbers[place_b])
),
ranked AS (
    SELECT *, rank() OVER by_a + count(*) OVER by_a AS rank_a, rank() OVER by_b + count(*) OVER by_b AS rank_b
    FROM points
    WINDOW by_a AS (PARTITION BY field_a, field_b ORDER BY a), by_b AS (PARTITION BY field_a, field_b ORDER BY b)
)
SELECT
    field_a, field_b, count(a) AS n,
    nullif(corr(a, b), 'NaN'::DOUBLE) AS pearson, nullif(corr(rank_a, rank_b), 'NaN'::DOUBLE) AS spearman
FROM pairs
LEFT JOIN ranked USING (field_a, field_b)
GROUP BY field_a, field_b
