WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY payment_date, payment_id) AS n,
        row_number() OVER (
            PARTITION BY customer_id, payment_status ORDER BY payment_date, payment_id
        ) AS n_of_status,
        lead(payment_date) OVER (PARTITION BY customer_id ORDER BY payment_date, payment_id) AS next_date
    FROM (SELECT DISTINCT * FROM billing_payments WHERE payment_status IN ('Success', 'Failed'))
)
SELECT
    customer_id,
    first(payment_id ORDER BY n) AS first_payment_id,
    min(payment_date) AS first_date,
    max(payment_date) AS last_date,
    count(*) AS failures,
    coalesce(sum(amount), 0)::DECIMAL(38, 2) AS failed_amount,
    last(next_date ORDER BY n) AS recovered_date
FROM numbered
WHERE payment_status = 'Failed'
GROUP BY customer_id, n - n_of_status
HAVING count(*) >= 2
