WITH visits AS ({{client_visits}}),
clients AS (
    SELECT client, min(visit_date) AS cohort_date, count(*) OVER (PARTITION BY min(visit_date)) AS cohort_size
    FROM visits
    GROUP BY client
)
SELECT
    cohort_date, (visit_date - cohort_date)::INTEGER AS days_later, count(DISTINCT client) AS active_clients,
    cohort_size, active_clients / cohort_size AS retained_share
FROM visits
JOIN clients USING (client)
GROUP BY cohort_date, days_later, cohort_size
