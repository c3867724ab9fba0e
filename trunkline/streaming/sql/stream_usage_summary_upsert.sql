SELECT
    customer_id,
    count(*) AS records,
    max(usage_month) AS latest_month,
    mean(voice_minutes) AS avg_voice_minutes,
    mean(sms_count) AS avg_sms_count,
    mean(data_usage_gb) AS avg_data_usage_gb,
    mean(roaming_charges) AS avg_roaming_charges,
    mean(overage_charges) AS avg_overage_charges
FROM (SELECT DISTINCT * FROM usage_data)
GROUP BY ALL
