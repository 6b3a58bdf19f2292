-- Each wallet's revenue per day, with trailing-week and all-time totals.
WITH days AS (
    SELECT to_address AS wallet_address, block_time::DATE AS payment_date,
        count(*) AS payment_count, sum(value_usdc)::DECIMAL(30, 6) AS total_usdc,
        count(DISTINCT from_address) AS sender_count
    FROM lower_case_ledger
    GROUP BY ALL
)
SELECT d.*,
    (sum(e.total_usdc) FILTER (e.payment_date > d.payment_date - 7))::DECIMAL(30, 6)
        AS trailing_7d_usdc,
    sum(e.total_usdc)::DECIMAL(30, 6) AS running_usdc
FROM days d
JOIN days e ON e.wallet_address = d.wallet_address AND e.payment_date <= d.payment_date
GROUP BY ALL
