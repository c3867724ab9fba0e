SELECT
    churn_month,
    churn_reason,
    customers,
    customers / sum(customers) OVER (PARTITION BY churn_month) AS share_of_month,
    lost_monthly_charge
FROM (
    SELECT
        date_trunc('month', churn_date)::DATE AS churn_month,
        churn_reason,
        count(DISTINCT customer_id) AS customers,
        coalesce(sum(monthly_charge), 0)::DECIMAL(38, 2) AS lost_monthly_charge
    FROM churn_labels
    LEFT JOIN accounts USING (customer_id)
    WHERE churned = 1
    GROUP BY ALL
)
