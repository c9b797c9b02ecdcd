-- The sensor messages with their payload as text. Two hex digits are one byte; bytes outside a UTF-8 sequence go.
SELECT
    arrival_seq, received_at, topic,
    decode(unhex(coalesce(array_to_string(regexp_extract_all(
        hex(payload),
        '([0-7].|(?:C[2-9A-F]|D.|E0[AB].|E[1-9ABCEF][89AB].|ED[89].|(?:F0[9AB].|F[123][89AB].|F48.)[89AB].)[89AB].)|..',
        1
    ), ''), ''))) AS payload
FROM sensor_messages
WHERE topic = 'edge/sensor' OR starts_with(topic, 'edge/sensor/')
