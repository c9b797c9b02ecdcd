-- The decoded sensor messages with the sensor id from their payload.
WITH decoded AS ({{decoded_messages}})
SELECT decoded.*, CASE WHEN id.type = 'NULL' THEN 'None' ELSE coalesce(id.text, 'unknown') END AS sensor_id
FROM decoded
LEFT JOIN (FROM ({{payload_members}}) WHERE key = 'sensor_id') AS id USING (arrival_seq)
