SELECT DISTINCT
    score AS churn_probability_score,
    count(*) OVER same AS customers,
    (sum(gone) OVER same)::BIGINT AS churned,
    mean(gone) OVER same AS observed_share,
    mean(gone) OVER flagged AS cutoff_precision,
    sum(gone) OVER flagged / nullif(sum(gone) OVER (), 0) AS cutoff_recall
FROM (SELECT score, (churned = 1)::INT AS gone FROM ${scored_accounts} JOIN churn_labels USING (customer_id))
WINDOW same AS (PARTITION BY score), flagged AS (ORDER BY score DESC)
