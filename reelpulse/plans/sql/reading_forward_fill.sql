SELECT
    sensor_id, edge_node, seq, sent_at, known[1] AS temperature, known[2] AS humidity, known[3] AS voltage,
    (list_count(known) - list_count(own))::INTEGER AS filled
FROM (
    SELECT
        sensor_id, edge_node, seq, sent_at, [temperature, humidity, voltage] AS own,
        [
            last_value(temperature IGNORE NULLS) OVER so_far,
            last_value(humidity IGNORE NULLS) OVER so_far,
            last_value(voltage IGNORE NULLS) OVER so_far
        ] AS known
    FROM ({{logged_readings}})
    WINDOW so_far AS (PARTITION BY sensor_id, edge_node ORDER BY sent_at, seq)
)
