WITH points AS (
    SELECT sensor_id, edge_node, measure, epoch_us(sent_at) AS micros, avg(value) AS value
    FROM (UNPIVOT ({{logged_readings}}) ON temperature, humidity, voltage INTO NAME measure VALUE value)
    GROUP BY ALL
),
lines AS (
    SELECT *, lead(micros) OVER series - micros AS gap, lead(value) OVER series - value AS rise
    FROM points
    WINDOW series AS (PARTITION BY sensor_id, edge_node, measure ORDER BY micros)
),
grid AS (
    SELECT *, unnest(range(
        micros + (-micros % 300000000 + 300000000) % 300000000, micros + if(gap <= 3600000000, gap, 1), 300000000
    )) AS grid_micros
    FROM lines
),
interpolated AS (
    SELECT * REPLACE (if(grid_micros = micros, value, value + rise * ((grid_micros - micros) / gap)) AS value) FROM grid
)
SELECT
    sensor_id, edge_node, make_timestamp(grid_micros)::TIMESTAMPTZ AS grid_at,
    max(value) FILTER (measure = 'temperature') AS temperature,
    max(value) FILTER (measure = 'humidity') AS humidity,
    max(value) FILTER (measure = 'voltage') AS voltage
FROM interpolated
GROUP BY ALL
