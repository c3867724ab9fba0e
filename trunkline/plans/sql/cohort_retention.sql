SELECT
    date_trunc('quarter', registration_date)::DATE AS cohort,
    month_end,
    count(*) AS cohort_size,
    count(*) - count(*) FILTER (churned = 1 AND churn_date <= month_end) AS retained,
    retained / cohort_size AS retention
FROM (
    SELECT
        *,
        unnest([last_day(make_date(2024, month, 1)) FOR month IN range(5, 11)]) AS month_end
    FROM customers
    JOIN churn_labels USING (customer_id)
    WHERE registration_date < '2024-05-01' AND NOT (churned = 1 AND churn_date IS NULL)
)
GROUP BY cohort, month_end
