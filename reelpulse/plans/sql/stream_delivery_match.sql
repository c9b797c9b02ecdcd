SELECT sensor_id, edge_node, seq, sent_at, count(arrival_seq) > 0 AS on_time, min(arrival_seq) AS arrival_seq
FROM sensor_readings
LEFT JOIN (FROM ({{received_readings}}) WHERE abs(epoch_us(received_at) - epoch_us(sent_at)) <= 600000000)
    USING (sensor_id, edge_node, seq, sent_at)
GROUP BY sensor_id, edge_node, seq, sent_at
