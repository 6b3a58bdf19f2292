-- Revenue per wallet and ten minutes, with late payments apart.
WITH payments AS (
    SELECT *, landed_at > block_time + INTERVAL 1 HOUR AS is_late FROM stream_verified_payments
)
SELECT to_address AS wallet_address, time_bucket(INTERVAL 10 MINUTE, block_time) AS window_start,
    count(*) FILTER (NOT is_late) AS payment_count,
    sum(if(is_late, 0, value_usdc))::DECIMAL(30, 6) AS total_usdc,
    count(*) FILTER (is_late) AS late_count,
    sum(if(is_late, value_usdc, 0))::DECIMAL(30, 6) AS late_usdc
FROM payments
GROUP BY ALL
