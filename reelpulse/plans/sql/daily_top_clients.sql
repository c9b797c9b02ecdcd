SELECT
    visit_date, (row_number() OVER (PARTITION BY visit_date ORDER BY count(*) DESC, client))::INTEGER AS position,
    client, count(*) AS visits, 100 * count(*) / sum(count(*)) OVER (PARTITION BY visit_date) AS share_percent
FROM ({{client_visits}})
GROUP BY visit_date, client
QUALIFY position <= 10
