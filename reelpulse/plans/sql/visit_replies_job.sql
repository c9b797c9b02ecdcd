SELECT arrival_seq, row_number() OVER (ORDER BY arrival_seq) AS visit_count, client AS last_client_ip
FROM ({{client_visits}})
