-- The typed records of raw that have a title and a rating.
SELECT * FROM ({{typed}}) WHERE title IS NOT NULL AND rating_score_num IS NOT NULL
