WITH profiles AS (
    SELECT churned, score
    FROM customers
    JOIN ${scored_accounts} USING (customer_id)
    JOIN churn_labels USING (customer_id)
)
SELECT 'customer_support_summary' AS view_name, count(*) AS row_count
FROM (SELECT DISTINCT customer_id FROM support_tickets)
UNION ALL
SELECT 'latest_usage', count(DISTINCT customer_id)
FROM usage_data
UNION ALL
SELECT 'customer_360', count(*)
FROM profiles
UNION ALL
SELECT 'high_risk_customers', count(*)
FROM profiles
WHERE churned = 0 AND score > 60
