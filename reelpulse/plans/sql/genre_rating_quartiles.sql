SELECT
    genre, count(*) AS movie_count, min(rating) AS min_rating, quantile_cont(rating, 0.25) AS q1,
    quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q3, max(rating) AS max_rating
FROM (SELECT rating_score_num AS rating, unnest(string_split(genres, '/')) AS genre FROM ({{finitely_rated}}))
GROUP BY genre
