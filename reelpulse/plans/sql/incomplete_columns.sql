WITH cells AS (
    SELECT 'films' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM films) ON COLUMNS(*))
    UNION ALL
    SELECT 'sensor_readings', *
    FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM sensor_readings) ON COLUMNS(*))
    UNION ALL
    SELECT 'site_visits', *
    FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM site_visits) ON COLUMNS(*))
)
SELECT
    table_name, name AS field, count(*) AS row_count, count(*) FILTER (trim(value, ' ') = '') AS missing_count,
    round_even(missing_count * 1000000 / row_count, 0) / 10000 AS missing_ratio_percent
FROM cells
GROUP BY table_name, name
HAVING missing_count > 0
