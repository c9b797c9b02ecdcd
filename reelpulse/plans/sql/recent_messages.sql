SELECT (row_number() OVER (ORDER BY arrival_seq DESC) - 1)::INTEGER AS position, *
FROM ({{decoded_messages}})
QUALIFY position < 100
