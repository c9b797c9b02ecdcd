SELECT
    sensor_id, to_timestamp(floor(epoch_us(sent_at) / 600e6) * 600) AS window_start, count(*) AS readings,
    avg(temperature) AS avg_temperature, max(temperature) AS max_temperature
FROM ({{received_readings}})
WHERE abs(epoch_us(received_at) - epoch_us(sent_at)) <= 3600000000
GROUP BY sensor_id, window_start
