WITH usage AS (
    SELECT
        customer_id,
        count(DISTINCT usage_month) AS months,
        mean(data_usage_gb) AS avg_data_usage_gb
    FROM (SELECT DISTINCT * FROM usage_data)
    WHERE regexp_full_match(usage_month, '[0-9]{4}-(0[1-9]|1[0-2])') AND usage_month < '2024-05'
    GROUP BY ALL
),
support AS (
    SELECT
        customer_id,
        count(*) AS opened,
        count(*) - count(*) FILTER (resolved_date < '2024-05-01') AS unresolved
    FROM support_tickets
    WHERE created_date < '2024-05-01'
    GROUP BY ALL
),
billing AS (
    SELECT
        customer_id,
        count(*) AS made,
        count(*) FILTER (payment_status = 'Failed') AS failed,
        count(*) FILTER (late_payment) AS late,
        max(payment_date) FILTER (payment_status = 'Success') AS last_paid
    FROM (SELECT DISTINCT * FROM billing_payments)
    WHERE payment_date < '2024-05-01'
    GROUP BY ALL
),
network AS (
    SELECT
        customer_id,
        mean(call_drop_rate) AS avg_call_drop_rate,
        mean(latency_ms) AS avg_latency_ms
    FROM (SELECT DISTINCT * FROM network_quality)
    WHERE measurement_date < '2024-05-01'
    GROUP BY ALL
)
SELECT
    customer_id,
    churned,
    coalesce(months, 0) AS usage_months,
    avg_data_usage_gb,
    coalesce(opened, 0) AS tickets,
    coalesce(unresolved, 0) AS unresolved_tickets,
    coalesce(made, 0) AS payments,
    coalesce(failed, 0) AS failed_payments,
    coalesce(late, 0) AS late_payments,
    (DATE '2024-05-01' - last_paid)::INT AS days_since_payment,
    avg_call_drop_rate,
    avg_latency_ms
FROM churn_labels
LEFT JOIN usage USING (customer_id)
LEFT JOIN support USING (customer_id)
LEFT JOIN billing USING (customer_id)
LEFT JOIN network USING (customer_id)
