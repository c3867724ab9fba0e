SELECT
    *,
    product(1 - churned / at_risk) OVER (PARTITION BY contract_type ORDER BY tenure_months) AS survival
FROM (
    SELECT DISTINCT
        contract_type,
        tenure_months,
        count(*) OVER (PARTITION BY contract_type ORDER BY tenure_months DESC) AS at_risk,
        count(*) FILTER (churned = 1) OVER (PARTITION BY contract_type, tenure_months) AS churned
    FROM accounts
    JOIN churn_labels USING (customer_id)
    WHERE tenure_months >= 0
)
