WITH checked AS (
    SELECT
        filter_id, topic_filter, string_split(topic_filter, '/') AS levels,
        coalesce(regexp_full_match(nullif(topic_filter, ''), '(([^/+#]*|\+)/)*([^/+#]*|\+|#)'), false) AS valid
    FROM topic_filters
),
patterns AS (
    SELECT *, array_to_string([
        CASE level WHEN '+' THEN '/[^/]*' WHEN '#' THEN '(/.*)?' ELSE '/' || regexp_escape(level) END
        FOR level IN levels
    ], '') AS pattern
    FROM checked
),
topics AS (SELECT topic, count(*) AS messages, max(arrival_seq) AS arrival_seq FROM sensor_messages GROUP BY topic)
SELECT
    filter_id, valid, coalesce(sum(messages), 0)::BIGINT AS messages, count(topic) AS topics,
    max(arrival_seq) AS last_arrival_seq
FROM patterns
LEFT JOIN topics ON valid AND regexp_full_match('/' || topic, pattern, 's')
    AND NOT (starts_with(topic, '$') AND levels[1] IN ('+', '#'))
GROUP BY filter_id, valid
