WITH raw AS (FROM films),
lists AS (
    SELECT name AS field, movie_id, string_split(value, '/') AS elements
    FROM (UNPIVOT ({{blanked}}) ON genres, countries)
    WHERE movie_id IS NOT NULL
)
SELECT field, movie_id, generate_subscripts(elements, 1)::INTEGER AS position, unnest(elements) AS element FROM lists
