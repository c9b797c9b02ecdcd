SELECT
    sensor_id, to_timestamp(floor(epoch_us(sent_at) / 3600e6) * 3600) AS hour_start, count(*) AS readings,
    avg(temperature) AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
    avg(humidity) AS avg_humidity, min(voltage) AS min_voltage
FROM ({{logged_readings}})
GROUP BY sensor_id, hour_start
