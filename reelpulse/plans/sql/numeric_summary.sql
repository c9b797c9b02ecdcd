WITH raw AS (FROM films),
numbers AS (SELECT COLUMNS('_num$')::DOUBLE FROM ({{cleaned}}))
SELECT 'mean' AS summary, avg(COLUMNS(*)) FROM numbers
UNION ALL
SELECT
    'stddev',
    CASE WHEN bool_and(isfinite(COLUMNS(*))) THEN stddev_samp(if(isfinite(COLUMNS(*)), COLUMNS(*), NULL))
        WHEN count(COLUMNS(*)) > 1 THEN 'NaN'::DOUBLE END
FROM numbers
UNION ALL
SELECT 'min', min(COLUMNS(*)) FROM numbers
UNION ALL
SELECT 'max', max(COLUMNS(*)) FROM numbers
