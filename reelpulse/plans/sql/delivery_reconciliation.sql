WITH received AS (
    SELECT sensor_id, edge_node, seq, sent_at, count(*) AS copies FROM ({{received_readings}}) GROUP BY ALL
),
sent AS (SELECT DISTINCT sensor_id, edge_node, seq, sent_at, true AS in_log FROM sensor_readings)
SELECT
    sensor_id, edge_node, count(in_log) AS logged, count(copies) FILTER (in_log) AS delivered,
    count(*) - count(copies) AS lost, count(*) - count(in_log) AS unlogged,
    coalesce(sum(copies - 1), 0)::BIGINT AS extra_copies
FROM sent
FULL JOIN received USING (sensor_id, edge_node, seq, sent_at)
GROUP BY sensor_id, edge_node
