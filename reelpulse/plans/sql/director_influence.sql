WITH RECURSIVE credits AS ({{credits}}),
links AS (
    SELECT DISTINCT a.director, b.director AS partner
    FROM credits AS a
    JOIN credits AS b ON a.directors = b.directors AND a.director <> b.director
),
nodes AS (SELECT director, count(*) AS partners, 1 / count(*) OVER () AS even_share FROM links GROUP BY director),
scores (step, director, partners, score) AS (
    SELECT 0, director, partners, even_share FROM nodes
    UNION ALL
    SELECT step + 1, nodes.director, nodes.partners, 0.15 * even_share + 0.85 * sum(score / scores.partners)
    FROM scores
    JOIN links ON links.director = scores.director
    JOIN nodes ON nodes.director = links.partner
    WHERE step < 20
    GROUP BY step, nodes.director, nodes.partners, even_share
)
SELECT director, partners, score FROM scores WHERE step = 20
