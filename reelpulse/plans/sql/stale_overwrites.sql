SELECT
    sensor_id, count(*) AS readings, count(*) FILTER (sent_at < replaced) AS stale_overwrites,
    max(sent_at) AS newest_sent_at, arg_max(sent_at, arrival_seq) AS shown_sent_at,
    newest_sent_at <> shown_sent_at AS ends_stale
FROM (
    SELECT *, lag(sent_at) OVER (PARTITION BY sensor_id ORDER BY arrival_seq) AS replaced FROM ({{received_readings}})
)
GROUP BY sensor_id
