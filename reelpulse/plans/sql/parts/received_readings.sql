-- The sensor messages that carry a whole identity.
SELECT * FROM ({{parsed_messages}})
WHERE sensor_id IS NOT NULL AND edge_node IS NOT NULL AND seq IS NOT NULL AND sent_at IS NOT NULL
