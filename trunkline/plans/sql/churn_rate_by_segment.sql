SELECT
    *,
    ((20000 * churned + customers) // (2 * customers) * 0.01)::DECIMAL(5, 2) AS churn_rate
FROM (
    SELECT
        grouping(plan_type, contract_type, state)::INT AS summed_over,
        plan_type,
        contract_type,
        state,
        count(*) AS customers,
        count(*) FILTER (churned = 1) AS churned
    FROM customers
    JOIN accounts USING (customer_id)
    JOIN churn_labels USING (customer_id)
    GROUP BY CUBE (plan_type, contract_type, state)
    HAVING count(*) > 0
)
