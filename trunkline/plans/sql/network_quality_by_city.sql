SELECT
    state,
    city,
    date_trunc('week', measurement_date)::DATE AS week_start,
    count(*) AS measurements,
    count(DISTINCT customer_id) AS customers,
    mean(avg_download_speed_mbps) AS avg_download_mbps,
    mean(latency_ms) AS avg_latency_ms,
    mean(call_drop_rate) AS avg_call_drop_rate,
    min(network_availability) AS min_availability
FROM (SELECT DISTINCT * FROM network_quality)
LEFT JOIN customers USING (customer_id)
GROUP BY ALL
