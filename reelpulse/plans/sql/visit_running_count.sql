SELECT
    arrival_seq, client,
    row_number() OVER (ORDER BY arrival_seq) AS visit_count,
    row_number() OVER (PARTITION BY client ORDER BY arrival_seq) AS client_visit_count
FROM ({{client_visits}})
