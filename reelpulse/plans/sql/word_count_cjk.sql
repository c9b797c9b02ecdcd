SELECT lower(run) AS word, count(*) AS count
FROM (
    SELECT unnest(
        regexp_extract_all(concat_ws(' ', title, original_title, summary), '[0-9A-Za-z\x{4E00}-\x{9FA5}]+')
    ) AS run
    FROM films
)
GROUP BY word
