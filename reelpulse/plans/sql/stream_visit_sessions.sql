WITH marked AS (
    SELECT
        *,
        epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY client ORDER BY received_at) AS pause
    FROM ({{client_visits}})
)
SELECT client, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS visits
FROM (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY client ORDER BY received_at) AS number
    FROM marked
)
GROUP BY client, number
