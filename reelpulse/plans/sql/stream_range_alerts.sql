SELECT
    arrival_seq, sensor_id, edge_node,
    lag(new_state, 1, 'normal') OVER (PARTITION BY sensor_id, edge_node ORDER BY arrival_seq) AS previous_state,
    new_state, temperature
FROM (
    SELECT *, CASE WHEN temperature < 20 THEN 'low' WHEN temperature > 35 THEN 'high' ELSE 'normal' END AS new_state
    FROM ({{received_readings}})
    WHERE temperature IS NOT NULL
)
QUALIFY previous_state <> new_state
