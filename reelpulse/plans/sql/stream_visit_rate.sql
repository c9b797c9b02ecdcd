SELECT
    to_timestamp((floor(epoch_us(received_at) / 60e6) - minutes_back) * 60) AS window_start,
    count(*) AS visits, count(forwarded_for) AS forwarded_visits
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM site_visits)
GROUP BY window_start
