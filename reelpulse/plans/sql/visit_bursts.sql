WITH counted AS (
    SELECT client, received_at, minute, count(*) OVER (PARTITION BY client, minute) AS in_minute
    FROM (SELECT *, floor(epoch_us(received_at) / 60e6) AS minute FROM ({{client_visits}}))
),
numbered AS (
    SELECT *, minute - dense_rank() OVER (PARTITION BY client ORDER BY minute) AS burst
    FROM counted
    WHERE in_minute >= 20
)
SELECT
    client, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS visits,
    max(in_minute) AS peak_per_minute
FROM numbered
GROUP BY client, burst
