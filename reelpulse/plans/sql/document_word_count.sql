SELECT lower(run) AS word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '[\x30-\x5Ca-z]+')) AS run FROM documents)
GROUP BY word
