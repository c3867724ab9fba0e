SELECT
    state,
    (row_number() OVER (PARTITION BY state ORDER BY expected_loss DESC, customer_id))::INT AS call_rank,
    customer_id,
    score AS churn_probability_score,
    expected_loss
FROM (
    SELECT
        state,
        customer_id,
        score,
        (monthly_charge * score::INT * 0.01)::DECIMAL(38, 4) AS expected_loss
    FROM customers
    JOIN ${scored_accounts} USING (customer_id)
    JOIN churn_labels USING (customer_id)
    WHERE churned = 0
)
WHERE expected_loss > 0
QUALIFY call_rank <= 20
