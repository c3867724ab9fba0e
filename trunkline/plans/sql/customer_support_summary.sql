SELECT
    customer_id,
    count(*) AS total_tickets,
    mean(satisfaction_score) AS avg_satisfaction,
    count(*) FILTER (status = 'Open') AS open_tickets,
    count(*) FILTER (status = 'Closed') AS closed_tickets,
    mean(resolution_time_days) AS avg_resolution_days,
    count(*) FILTER (escalated) AS escalated_tickets
FROM support_tickets
GROUP BY ALL
