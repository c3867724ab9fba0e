WITH sizes AS (
    SELECT 'customers' AS table_name, count(*) AS row_count
    FROM customers
    UNION ALL
    SELECT 'accounts', count(*)
    FROM accounts
    UNION ALL
    SELECT 'usage_data', count(*)
    FROM usage_data
    UNION ALL
    SELECT 'support_tickets', count(*)
    FROM support_tickets
    UNION ALL
    SELECT 'billing_payments', count(*)
    FROM billing_payments
    UNION ALL
    SELECT 'network_quality', count(*)
    FROM network_quality
    UNION ALL
    SELECT 'churn_labels', count(*)
    FROM churn_labels
)
SELECT *
FROM sizes
UNION ALL
SELECT 'TOTAL', sum(row_count)::BIGINT
FROM sizes
