SELECT
    customer_id,
    first_name,
    last_name,
    age,
    gender,
    state,
    city,
    credit_score,
    plan_type,
    monthly_charge,
    contract_type,
    tenure_months,
    autopay_enabled,
    churned,
    score AS churn_probability_score,
    churn_reason
FROM customers
JOIN ${scored_accounts} USING (customer_id)
JOIN churn_labels USING (customer_id)
