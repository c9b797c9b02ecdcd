WITH counts AS (SELECT count(*) - count(nullif(trim(COLUMNS(*), ' '), '')) FROM films)
SELECT
    field, missing_count,
    round_even(missing_count * 1000000 / nullif((SELECT count(*) FROM films), 0), 0) / 10000 AS missing_ratio_percent
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME field VALUE missing_count)
