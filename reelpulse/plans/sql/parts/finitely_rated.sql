-- The typed films that have a title and a finite rating.
WITH raw AS (FROM films)
SELECT * FROM ({{rated}}) WHERE isfinite(rating_score_num)
