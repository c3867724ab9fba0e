-- Every account with its scorecard points and score.
SELECT
    *,
    least(85, 15 + contract_points + tenure_points + charge_points + autopay_points)::DECIMAL(21, 2) AS score
FROM (
    SELECT
        *,
        CASE contract_type
            WHEN 'Month-to-Month' THEN 25
            WHEN 'One Year' THEN 10
            ELSE 0
        END AS contract_points,
        if(
            tenure_months <= 5, 25, if(tenure_months <= 11, 15, if(tenure_months >= 37, -15, 0))
        ) AS tenure_points,
        if(monthly_charge > 100, 15, 0) AS charge_points,
        if(autopay_enabled = false, 10, 0) AS autopay_points
    FROM accounts
)
