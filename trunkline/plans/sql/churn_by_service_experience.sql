WITH incidents AS (
    SELECT 'tickets' AS factor, customer_id, ticket_id AS id
    FROM support_tickets
    WHERE created_date < '2024-05-01'
    UNION
    SELECT 'failed_payments', customer_id, payment_id
    FROM billing_payments
    WHERE payment_status = 'Failed' AND payment_date < '2024-05-01'
    UNION
    SELECT 'poor_network', customer_id, quality_id
    FROM network_quality
    WHERE call_drop_rate > 5 AND measurement_date < '2024-05-01'
),
counted AS (
    SELECT
        factor,
        customer_id,
        (churned = 1)::INT AS gone,
        least(count(id), 3)::INT AS incidents
    FROM (SELECT *, unnest(['tickets', 'failed_payments', 'poor_network']) AS factor FROM churn_labels)
    LEFT JOIN incidents USING (factor, customer_id)
    GROUP BY ALL
)
SELECT
    factor,
    incidents,
    count(*) AS customers,
    sum(gone)::BIGINT AS churned,
    churned / customers AS churn_share,
    churn_share / (SELECT nullif(count(*) FILTER (l.churned = 1), 0) / count(*) FROM churn_labels l) AS lift
FROM counted
GROUP BY factor, incidents
