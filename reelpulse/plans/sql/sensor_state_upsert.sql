SELECT
    sensor_id, count(*) OVER sensor AS messages, min(arrival_seq) OVER sensor AS first_arrival_seq,
    arrival_seq, received_at, topic, payload
FROM ({{keyed_messages}})
WINDOW sensor AS (PARTITION BY sensor_id)
QUALIFY arrival_seq = max(arrival_seq) OVER sensor
