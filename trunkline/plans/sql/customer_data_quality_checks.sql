WITH known AS (
    SELECT customer_id, true AS is_known
    FROM customers
)
SELECT *
FROM (
    SELECT 'accounts', 'unknown_customer', count(*), count(*) - count(is_known)
    FROM accounts
    LEFT JOIN known USING (customer_id)
    UNION ALL
    SELECT 'usage_data', 'unknown_customer', count(*), count(*) - count(is_known)
    FROM usage_data
    LEFT JOIN known USING (customer_id)
    UNION ALL
    SELECT 'support_tickets', 'unknown_customer', count(*), count(*) - count(is_known)
    FROM support_tickets
    LEFT JOIN known USING (customer_id)
    UNION ALL
    SELECT 'billing_payments', 'unknown_customer', count(*), count(*) - count(is_known)
    FROM billing_payments
    LEFT JOIN known USING (customer_id)
    UNION ALL
    SELECT 'network_quality', 'unknown_customer', count(*), count(*) - count(is_known)
    FROM network_quality
    LEFT JOIN known USING (customer_id)
    UNION ALL
    SELECT 'churn_labels', 'unknown_customer', count(*), count(*) - count(is_known)
    FROM churn_labels
    LEFT JOIN known USING (customer_id)
    UNION ALL
    SELECT 'usage_data', 'repeated_row', count(*), count(*) - count(DISTINCT usage_id)
    FROM usage_data
    UNION ALL
    SELECT
        'billing_payments',
        'repeated_row',
        count(*),
        count(*) - count(DISTINCT payment_id)
    FROM billing_payments
    UNION ALL
    SELECT
        'network_quality',
        'repeated_row',
        count(*),
        count(*) - count(DISTINCT quality_id)
    FROM network_quality
    UNION ALL
    SELECT
        'customers',
        'no_account',
        count(*),
        count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM accounts))
    FROM customers
    UNION ALL
    SELECT
        'customers',
        'credit_range',
        count(*),
        count(*) FILTER (credit_score NOT BETWEEN 300 AND 850)
    FROM customers
    UNION ALL
    SELECT
        'accounts',
        'negative_value',
        count(*),
        count(*) FILTER (monthly_charge < 0 OR tenure_months < 0)
    FROM accounts
    UNION ALL
    SELECT
        'usage_data',
        'bad_month',
        count(*),
        count(*) FILTER (NOT regexp_full_match(usage_month, '[0-9]{4}-(0[1-9]|1[0-2])'))
    FROM usage_data
    UNION ALL
    SELECT
        'support_tickets',
        'resolution_mismatch',
        count(*),
        count(*) FILTER (resolved_date < created_date OR resolved_date - created_date <> resolution_time_days)
    FROM support_tickets
    UNION ALL
    SELECT
        'billing_payments',
        'late_mismatch',
        count(*),
        count(*) FILTER (late_payment <> (days_late > 0))
    FROM billing_payments
    UNION ALL
    SELECT
        'network_quality',
        'availability_range',
        count(*),
        count(*) FILTER (network_availability NOT BETWEEN 0 AND 100)
    FROM network_quality
    UNION ALL
    SELECT
        'churn_labels',
        'date_mismatch',
        count(*),
        count(*) FILTER ((churned = 1) = (churn_date IS NULL))
    FROM churn_labels
) AS checks (table_name, check_name, checked_rows, failed_rows)
