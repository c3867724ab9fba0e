SELECT
    account_id,
    customer_id,
    contract_points,
    tenure_points,
    charge_points,
    autopay_points,
    score AS churn_probability_score,
    score < 15 + contract_points + tenure_points + charge_points + autopay_points AS capped
FROM ${scored_accounts}
