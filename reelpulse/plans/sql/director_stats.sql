SELECT
    director, count(*) AS movie_count, avg(rating_score_num) AS avg_rating,
    min(year_num) AS first_year, max(year_num) AS last_year, sum(rating_count_num)::BIGINT AS total_raters,
    first(title ORDER BY rating_score_num DESC, rating_count_num DESC, title) AS best_title
FROM ({{finitely_rated}})
JOIN ({{credits}}) USING (directors)
GROUP BY director
