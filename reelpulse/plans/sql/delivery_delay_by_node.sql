SELECT
    edge_node, len(delays) AS readings, delays[1] AS min_delay_us, delays[(len(delays) + 1) // 2] AS median_delay_us,
    delays[(95 * len(delays) + 99) // 100] AS p95_delay_us, delays[-1] AS max_delay_us,
    len([delay FOR delay IN delays IF delay < 0]) AS early_readings
FROM (
    SELECT edge_node, list_sort(list(epoch_us(received_at) - epoch_us(sent_at))) AS delays
    FROM ({{received_readings}})
    GROUP BY edge_node
)
