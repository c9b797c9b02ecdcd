SELECT sensor_id, edge_node, seq, sent_at, arrival_seq, received_at
FROM ({{received_readings}})
QUALIFY row_number() OVER (PARTITION BY sensor_id, edge_node, seq, sent_at ORDER BY arrival_seq) = 1
