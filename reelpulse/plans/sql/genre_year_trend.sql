WITH yearly AS (
    SELECT genre, year_num, count(*) AS movie_count, avg(rating_score_num) AS avg_rating
    FROM (SELECT *, unnest(string_split(genres, '/')) AS genre FROM ({{finitely_rated}}))
    WHERE year_num BETWEEN 1980 AND 2025
    GROUP BY genre, year_num
)
SELECT
    this.*,
    CASE WHEN this.year_num > 1980
        THEN this.movie_count - coalesce(max(past.movie_count) FILTER (past.year_num = this.year_num - 1), 0)
    END AS count_change,
    sum(past.avg_rating * past.movie_count) / sum(past.movie_count) AS avg_rating_5y
FROM yearly AS this
JOIN yearly AS past ON past.genre = this.genre AND past.year_num BETWEEN this.year_num - 4 AND this.year_num
GROUP BY this.genre, this.year_num, this.movie_count, this.avg_rating
