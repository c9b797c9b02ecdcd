WITH ranges (measure, lowest, highest) AS (VALUES ('temperature', 20, 35), ('humidity', 35, 80), ('voltage', 3.1, 4.2)),
sided AS (
    SELECT *, CASE WHEN value < lowest THEN 'low' WHEN value > highest THEN 'high' END AS side
    FROM (UNPIVOT ({{logged_readings}}) ON temperature, humidity, voltage INTO NAME measure VALUE value)
    JOIN ranges USING (measure)
),
stretches AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY sensor_id, edge_node, measure ORDER BY sent_at, seq)
            - row_number() OVER (PARTITION BY sensor_id, edge_node, measure, side ORDER BY sent_at, seq) AS stretch
    FROM sided
)
SELECT
    sensor_id, edge_node, measure, min(sent_at) AS started_at, first(seq ORDER BY sent_at, seq) AS first_seq,
    max(sent_at) AS ended_at, side, count(*) AS readings,
    arg_max(value, greatest(lowest - value, value - highest)) AS extreme
FROM stretches
WHERE side IS NOT NULL
GROUP BY sensor_id, edge_node, measure, side, stretch
