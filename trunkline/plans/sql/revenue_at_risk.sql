SELECT
    plan_type,
    contract_type,
    count(*) AS active_customers,
    count(*) FILTER (score > 60) AS high_risk_customers,
    coalesce(sum(monthly_charge), 0)::DECIMAL(38, 2) AS monthly_revenue,
    coalesce(sum(monthly_charge * score::INT * 0.01), 0)::DECIMAL(38, 4) AS expected_loss
FROM ${scored_accounts}
JOIN churn_labels USING (customer_id)
WHERE churned = 0
GROUP BY ALL
