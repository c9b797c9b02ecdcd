-- The visits with their client and UTC date.
SELECT *, coalesce(forwarded_for, remote_addr) AS client, make_timestamp(epoch_us(received_at))::DATE AS visit_date
FROM site_visits
