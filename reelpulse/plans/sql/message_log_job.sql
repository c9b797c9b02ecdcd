SELECT *, 'mqtt:last:' || sensor_id AS state_key FROM ({{keyed_messages}})
