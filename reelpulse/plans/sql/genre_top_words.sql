WITH raw AS (FROM films),
words AS (
    SELECT genres, lower(unnest(regexp_extract_all(summary, '[0-9A-Za-z\x{4E00}-\x{9FA5}]+'))) AS word
    FROM ({{blanked}})
),
overall AS (SELECT word, count(*) / sum(count(*)) OVER () AS share FROM words GROUP BY word),
in_genre AS (
    SELECT genre, word, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY genre) AS share
    FROM (SELECT word, unnest(list_distinct(string_split(genres, '/'))) AS genre FROM words)
    GROUP BY genre, word
)
SELECT
    genre, (row_number() OVER (PARTITION BY genre ORDER BY count DESC, word))::INTEGER AS rank_in_genre,
    word, count, in_genre.share / overall.share AS lift
FROM in_genre
JOIN overall USING (word)
QUALIFY rank_in_genre <= 20
