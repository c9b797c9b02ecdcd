-- The twenty most frequent ASCII words of the relation raw.
SELECT lower(run) AS word, count(*) AS count
FROM (
    SELECT unnest(regexp_extract_all(concat_ws(' ', title, original_title, summary), '[\x30-\x5Ca-z]+')) AS run FROM raw
)
GROUP BY word
ORDER BY count DESC, word
LIMIT 20
