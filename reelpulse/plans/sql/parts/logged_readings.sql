-- Each logged reading once, with null for what is not finite.
SELECT DISTINCT
    sensor_id, edge_node, seq, sent_at,
    CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
    CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
    CASE WHEN isfinite(voltage) THEN voltage END AS voltage
FROM sensor_readings
