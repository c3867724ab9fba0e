SELECT
    *,
    sum(collected) OVER (PARTITION BY payment_method ORDER BY payment_month) AS collected_to_date
FROM (
    SELECT
        date_trunc('month', payment_date)::DATE AS payment_month,
        payment_method,
        count(*) AS payments,
        count(*) FILTER (payment_status = 'Failed') AS failed_payments,
        count(*) FILTER (late_payment) AS late_payments,
        mean(days_late) FILTER (late_payment) AS avg_days_late,
        coalesce(sum(amount) FILTER (payment_status = 'Success'), 0)::DECIMAL(38, 2) AS collected
    FROM (SELECT DISTINCT * FROM billing_payments)
    GROUP BY ALL
)
