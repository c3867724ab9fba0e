-- Decimal division is inexact here, so the means are rounded in whole millionths.
WITH amounts AS (
    SELECT
        customer_id,
        measure,
        (sum(amount) * 1000000)::HUGEINT AS millionths,
        count(*) AS n
    FROM (
        UNPIVOT usage_data ON data_usage_gb, roaming_charges, overage_charges INTO NAME measure VALUE amount
    )
    GROUP BY ALL
),
means AS (
    SELECT
        customer_id,
        measure,
        (
            (sign(millionths) * ((2 * abs(millionths) + n) // (2 * n)))::DECIMAL(24, 0) * 0.000001
        )::DECIMAL(18, 6) AS mean
    FROM amounts
)
SELECT
    u.*,
    (
        SELECT mean
        FROM means m
        WHERE m.customer_id = u.customer_id AND measure = 'data_usage_gb'
    ) AS avg_data_usage_gb,
    (
        SELECT mean
        FROM means m
        WHERE m.customer_id = u.customer_id AND measure = 'roaming_charges'
    ) AS avg_roaming_charges,
    (
        SELECT mean
        FROM means m
        WHERE m.customer_id = u.customer_id AND measure = 'overage_charges'
    ) AS avg_overage_charges
FROM (
    SELECT
        customer_id,
        max(usage_month) AS latest_month,
        mean(voice_minutes) AS avg_voice_minutes,
        mean(sms_count) AS avg_sms_count
    FROM usage_data
    GROUP BY ALL
) u
