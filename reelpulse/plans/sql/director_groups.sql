WITH RECURSIVE credits AS ({{credits}}),
links AS (SELECT DISTINCT a.director, b.director AS partner FROM credits AS a JOIN credits AS b USING (directors)),
reach (director, origin) AS (
    SELECT director, director FROM links GROUP BY director HAVING director = min(partner)
    UNION
    SELECT partner, origin FROM reach JOIN links USING (director)
)
SELECT director, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY director
