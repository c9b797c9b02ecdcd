SELECT
    arrival_seq,
    CASE WHEN NOT is_object THEN 'not_object'
        WHEN sensor_id IS NULL OR edge_node IS NULL OR seq IS NULL THEN 'bad_identity'
        WHEN sent_at IS NULL THEN 'bad_timestamp'
        WHEN temperature IS NULL OR humidity IS NULL OR voltage IS NULL THEN 'missing_measure'
        WHEN temperature BETWEEN 20 AND 35 AND humidity BETWEEN 35 AND 80 AND voltage BETWEEN 3.1 AND 4.2 THEN 'ok'
        ELSE 'out_of_range' END AS status,
    sensor_id, edge_node, seq, sent_at, temperature, humidity, voltage
FROM ({{parsed_messages}})
