SELECT
    ticket_type,
    priority,
    tickets,
    coalesce(len(days), 0) AS resolved_tickets,
    days[(len(days) + 1) // 2]::INT AS median_days,
    days[(9 * len(days) + 9) // 10]::INT AS p90_days,
    escalated_share,
    avg_satisfaction
FROM (
    SELECT
        ticket_type,
        priority,
        count(*) AS tickets,
        list_sort(list(resolved_date - created_date) FILTER (resolved_date >= created_date)) AS days,
        count(*) FILTER (escalated) / count(*) AS escalated_share,
        mean(satisfaction_score) FILTER (satisfaction_score BETWEEN 1 AND 5) AS avg_satisfaction
    FROM support_tickets
    GROUP BY ALL
)
