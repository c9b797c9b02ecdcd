SELECT
    arrival_seq, sensor_id, received_at AS valid_from,
    lead(received_at) OVER arrivals AS valid_to, lead(arrival_seq) OVER arrivals AS replaced_by
FROM ({{keyed_messages}})
WINDOW arrivals AS (PARTITION BY sensor_id ORDER BY arrival_seq)
