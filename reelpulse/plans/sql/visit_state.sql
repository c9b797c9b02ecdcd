SELECT count(*) AS visit_count, arg_max(client, arrival_seq) AS last_client_ip FROM ({{client_visits}})
