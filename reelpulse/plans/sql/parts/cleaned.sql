-- The typed records of raw that have a director, with their gaps filled.
SELECT * REPLACE (
    coalesce(original_title, title) AS original_title,
    coalesce(summary, '暂无简介') AS summary,
    coalesce(genres, '未知') AS genres,
    coalesce(countries, '未知') AS countries
)
FROM ({{typed}})
WHERE directors IS NOT NULL
