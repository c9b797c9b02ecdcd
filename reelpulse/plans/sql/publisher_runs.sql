WITH marked AS (
    SELECT *, coalesce(seq <= lag(seq) OVER (PARTITION BY sensor_id, edge_node ORDER BY sent_at, seq), true) AS restarts
    FROM ({{logged_readings}})
),
numbered AS (
    SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY sensor_id, edge_node ORDER BY sent_at, seq) AS run_no
    FROM marked
)
SELECT
    sensor_id, edge_node, run_no, min(sent_at) AS started_at, max(sent_at) AS ended_at,
    first(seq ORDER BY sent_at, seq) AS first_seq, last(seq ORDER BY sent_at, seq) AS last_seq,
    count(*) AS readings, last_seq - first_seq + 1 - readings AS missing
FROM numbered
GROUP BY sensor_id, edge_node, run_no
