WITH totals AS (
    SELECT
        customer_id,
        usage_month,
        TRY_CAST(usage_month || '-01' AS DATE) AS first_day,
        sum(data_usage_gb) AS total
    FROM (SELECT DISTINCT * FROM usage_data)
    WHERE data_usage_gb IS NOT NULL AND regexp_full_match(usage_month, '[0-9]{4}-(0[1-9]|1[0-2])')
    GROUP BY ALL
)
SELECT
    m.customer_id,
    m.usage_month,
    m.total::DECIMAL(38, 2) AS data_usage_gb,
    mean(b.total) AS baseline_gb,
    1 - m.total::DOUBLE / mean(b.total) AS drop_share
FROM totals m
JOIN totals b
    ON b.customer_id = m.customer_id
    AND date_diff('month', b.first_day, m.first_day) BETWEEN 1 AND 3
GROUP BY m.customer_id, m.usage_month, m.total
HAVING count(*) = 3 AND sum(b.total) > 0 AND m.total * 6 < sum(b.total)
