-- Each sender's payments, cut at every pause of 30 minutes or more.
WITH marked AS (
    SELECT *, block_time >= lag(block_time) OVER history + INTERVAL 30 MINUTE AS opens
    FROM lower_case_ledger
    WINDOW history AS (PARTITION BY from_address ORDER BY block_time)
), grouped AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY from_address ORDER BY block_time) AS number
    FROM marked
)
SELECT from_address, min(block_time) AS session_start, max(block_time) AS session_end,
    count(*) AS payment_count, sum(value_usdc)::DECIMAL(30, 6) AS total_usdc,
    count(DISTINCT to_address) AS wallet_count
FROM grouped
GROUP BY from_address, number
