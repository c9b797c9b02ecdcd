SELECT
    topic, sensor_id, count(*) AS messages, min(arrival_seq) AS first_arrival_seq, max(arrival_seq) AS last_arrival_seq
FROM ({{keyed_messages}})
WHERE NOT list_contains(string_split(topic, '/')[3:], sensor_id)
GROUP BY topic, sensor_id
