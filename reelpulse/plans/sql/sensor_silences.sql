WITH neighbours AS (
    SELECT
        sensor_id, received_at, max(received_at) OVER () AS newest,
        lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS resumed
    FROM ({{keyed_messages}})
)
SELECT sensor_id, received_at AS silent_from, coalesce(resumed, newest) AS silent_until, resumed IS NULL AS ongoing
FROM neighbours
WHERE epoch_us(silent_until) - epoch_us(received_at) > 3600000000
