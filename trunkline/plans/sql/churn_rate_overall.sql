SELECT
    total,
    churned,
    total - churned AS active,
    ((20000 * churned + total) // (2 * nullif(total, 0)) * 0.01)::DECIMAL(5, 2) AS churn_rate
FROM (SELECT count(*) AS total, count(*) FILTER (churned = 1) AS churned FROM churn_labels)
