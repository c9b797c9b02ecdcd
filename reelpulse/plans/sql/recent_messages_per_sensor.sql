SELECT
    sensor_id, (row_number() OVER (PARTITION BY sensor_id ORDER BY arrival_seq DESC) - 1)::INTEGER AS position,
    arrival_seq, received_at, topic, payload
FROM ({{keyed_messages}})
QUALIFY position < 100
