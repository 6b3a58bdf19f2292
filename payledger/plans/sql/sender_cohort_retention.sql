-- How many of each week's new senders pay in later weeks.
WITH payments AS (
    SELECT from_address, value_usdc, date_trunc('week', block_time)::DATE AS week,
        date_trunc('week', min(block_time) OVER (PARTITION BY from_address))::DATE AS cohort_week
    FROM lower_case_ledger
), cohorts AS (
    SELECT cohort_week, count(DISTINCT from_address) AS cohort_size FROM payments GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_size,
    count(DISTINCT from_address) AS active_senders, sum(value_usdc)::DECIMAL(30, 6) AS total_usdc,
    active_senders / cohort_size AS retention
FROM payments
JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
