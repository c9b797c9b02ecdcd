-- The sensor messages with each field of a reading that has the right JSON type.
WITH decoded AS ({{decoded_messages}}),
members AS (
    SELECT
        *,
        CASE WHEN type = 'VARCHAR' THEN text END AS string,
        CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM ({{payload_members}})
),
fields AS (
    SELECT
        arrival_seq,
        max(string) FILTER (key = 'sensor_id') AS sensor_id,
        max(string) FILTER (key = 'edge_node') AS edge_node,
        max(TRY_CAST(text AS BIGINT)) FILTER (key = 'seq' AND type IN ('BIGINT', 'UBIGINT')) AS seq,
        max(TRY_CAST(string AS TIMESTAMPTZ)) FILTER (key = 'timestamp' AND regexp_full_match(
            string, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
        )) AS sent_at,
        max(number) FILTER (key = 'temperature' AND isfinite(number)) AS temperature,
        max(number) FILTER (key = 'humidity' AND isfinite(number)) AS humidity,
        max(number) FILTER (key = 'voltage' AND isfinite(number)) AS voltage
    FROM members
    GROUP BY arrival_seq
)
SELECT * EXCLUDE (topic, payload), json_valid(payload) AND regexp_matches(payload, '^\s*\{') AS is_object
FROM decoded
LEFT JOIN fields USING (arrival_seq)
