SELECT
    quality_id,
    customer_id,
    measurement_date,
    row_number() OVER (ORDER BY customer_id, measurement_date, quality_id) AS row_num,
    printf('QUA%08d', row_num) AS surrogate_id
FROM (SELECT DISTINCT * FROM network_quality)
