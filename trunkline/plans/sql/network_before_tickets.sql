SELECT
    ticket_id,
    t.customer_id,
    created_date,
    count(*) FILTER (measurement_date >= created_date - 27) AS measurements,
    mean(call_drop_rate) FILTER (measurement_date >= created_date - 27) AS avg_call_drop_rate,
    mean(latency_ms) FILTER (measurement_date >= created_date - 27) AS avg_latency_ms,
    max(measurement_date) AS last_measurement_date
FROM support_tickets t
LEFT JOIN (SELECT DISTINCT * FROM network_quality) n
    ON n.customer_id = t.customer_id
    AND measurement_date <= created_date
GROUP BY ALL
