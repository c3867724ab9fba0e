WITH spans AS (
    SELECT
        priority,
        created_date AS opens,
        if(resolved_date < created_date, created_date, resolved_date) AS closes
    FROM support_tickets
),
days AS (
    SELECT priority, opens AS report_date
    FROM spans
    UNION
    SELECT priority, closes
    FROM spans
    WHERE closes IS NOT NULL
)
SELECT
    d.priority,
    report_date,
    count(*) FILTER (opens = report_date) AS opened,
    count(*) FILTER (closes = report_date) AS resolved,
    count(*) FILTER (closes IS NULL OR closes > report_date) AS backlog
FROM days d
JOIN spans t ON t.priority IS NOT DISTINCT FROM d.priority AND opens <= report_date
GROUP BY ALL
