-- Each distinct cell of directors, once for every director in it.
SELECT DISTINCT directors, trim(name, ' ') AS director
FROM (SELECT directors, unnest(string_split(directors, '/')) AS name FROM films)
WHERE trim(name, ' ') <> ''
