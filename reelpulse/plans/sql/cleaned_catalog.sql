WITH raw AS (FROM films)
SELECT * FROM ({{cleaned}})
