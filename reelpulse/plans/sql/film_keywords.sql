WITH words AS (
    SELECT movie_id, lower(unnest(regexp_extract_all(summary, '[0-9A-Za-z\x{4E00}-\x{9FA5}]+'))) AS word
    FROM films
    WHERE trim(movie_id, ' ') <> ''
),
scored AS (
    SELECT
        movie_id, word,
        count(*) * ln((SELECT count(DISTINCT movie_id) FROM words) / count(*) OVER (PARTITION BY word)) AS score
    FROM words
    GROUP BY movie_id, word
)
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, word))::INTEGER AS position, word, score
FROM scored
QUALIFY position <= 5
