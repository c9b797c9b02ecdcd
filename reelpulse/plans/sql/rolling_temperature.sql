SELECT
    sensor_id, edge_node, seq, sent_at, count(temperature) OVER period AS samples,
    avg(temperature) OVER period AS avg_temperature, max(temperature) OVER period AS max_temperature
FROM ({{logged_readings}})
WINDOW period AS (PARTITION BY sensor_id ORDER BY epoch_us(sent_at) RANGE 600000000 PRECEDING)
