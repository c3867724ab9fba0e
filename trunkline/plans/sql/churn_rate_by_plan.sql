SELECT
    *,
    ((20000 * churned + customers) // (2 * customers) * 0.01)::DECIMAL(5, 2) AS churn_rate
FROM (
    SELECT plan_type, count(*) AS customers, count(*) FILTER (churned = 1) AS churned
    FROM accounts
    JOIN churn_labels USING (customer_id)
    GROUP BY ALL
)
