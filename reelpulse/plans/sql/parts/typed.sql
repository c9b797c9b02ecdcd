-- The relation raw, with blank cells as null and its numbers read.
SELECT
    *,
    CASE WHEN regexp_full_match(year, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
        THEN TRY_CAST(regexp_replace(year, '\.\d*', '.0') AS INTEGER) END AS year_num,
    CASE WHEN NOT contains(rating_score, '_') THEN TRY_CAST(rating_score AS DOUBLE) END AS rating_score_num,
    CASE WHEN regexp_full_match(rating_count, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
        THEN TRY_CAST(regexp_replace(rating_count, '\.\d*', '.0') AS INTEGER) END AS rating_count_num,
    CASE WHEN regexp_full_match(collect_count, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
        THEN TRY_CAST(regexp_replace(collect_count, '\.\d*', '.0') AS INTEGER) END AS collect_count_num
FROM ({{blanked}})
