SELECT sensor_id, 'mqtt:last:' || sensor_id AS state_key, arrival_seq, received_at, topic, payload
FROM ({{keyed_messages}})
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY arrival_seq DESC) = 1
