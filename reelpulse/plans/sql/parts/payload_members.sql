-- The top-level members of the JSON objects in the relation decoded; of repeated ones, the last.
SELECT arrival_seq, member.key, member.type, member.value ->> '$' AS text
FROM decoded, json_each(CASE WHEN json_valid(payload) THEN payload ELSE '{}' END) AS member
QUALIFY row_number() OVER (PARTITION BY arrival_seq, member.key ORDER BY member.id DESC) = 1
