SELECT
    array_to_string(levels[1:depth], '/') AS branch, depth::INTEGER AS depth, count(DISTINCT topic) AS topics,
    count(*) AS messages, sum(octet_length(payload))::BIGINT AS payload_bytes
FROM (SELECT *, string_split(topic, '/') AS levels, generate_subscripts(levels, 1) AS depth FROM sensor_messages)
GROUP BY branch, depth
