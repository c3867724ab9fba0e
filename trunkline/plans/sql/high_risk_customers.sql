SELECT
    customer_id,
    first_name,
    last_name,
    plan_type,
    monthly_charge,
    tenure_months,
    score AS churn_probability_score,
    nullif(count(ticket_id), 0) AS total_tickets,
    mean(satisfaction_score) AS avg_satisfaction
FROM customers
JOIN ${scored_accounts} USING (customer_id)
JOIN churn_labels USING (customer_id)
LEFT JOIN support_tickets USING (customer_id)
WHERE churned = 0 AND score > 60
GROUP BY ALL
