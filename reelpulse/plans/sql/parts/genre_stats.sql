-- The genre report over the relation raw.
SELECT genre, count(*) AS movie_count, avg(rating_score_num) AS avg_rating, avg(collect_count_num) AS avg_collect_count
FROM (SELECT *, unnest(string_split(genres, '/')) AS genre FROM ({{rated}}))
GROUP BY genre
