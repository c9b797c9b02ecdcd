WITH points AS (
    SELECT *, (epoch_us(sent_at) - max(epoch_us(sent_at)) OVER (PARTITION BY sensor_id, edge_node)) / 86400e6 AS days
    FROM ({{logged_readings}})
    WHERE voltage IS NOT NULL
)
SELECT
    sensor_id, edge_node, count(*) AS readings, regr_slope(voltage, days) AS volts_per_day,
    regr_intercept(voltage, days) AS voltage_now, voltage_now + 7 * volts_per_day AS voltage_in_7d
FROM points
GROUP BY sensor_id, edge_node
HAVING count(*) >= 10 AND min(days) <= -1
