SELECT
    customer_id,
    churn_date,
    count(*) AS payments,
    coalesce(sum(amount), 0)::DECIMAL(38, 2) AS net_amount,
    max(payment_date) AS last_payment_date,
    max(payment_date - churn_date)::INT AS days_after_churn
FROM churn_labels
JOIN (SELECT DISTINCT * FROM billing_payments) USING (customer_id)
WHERE churned = 1 AND payment_status = 'Success' AND payment_date > churn_date
GROUP BY ALL
