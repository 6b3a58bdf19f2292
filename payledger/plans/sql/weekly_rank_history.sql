-- The all-time ranking of wallets at the end of each week.
WITH paid AS (
    SELECT to_address AS wallet_address, date_trunc('week', block_time)::DATE AS week_start,
        sum(value_usdc) AS paid_usdc
    FROM lower_case_ledger
    GROUP BY ALL
), calendar AS (
    SELECT wallet_address, unnest(generate_series(
        min(week_start), (SELECT max(week_start) FROM paid), INTERVAL 7 DAY
    ))::DATE AS week_start
    FROM paid
    GROUP BY wallet_address
), weeks AS (
    SELECT wallet_address, week_start, coalesce(paid_usdc, 0)::DECIMAL(30, 6) AS week_usdc,
        (sum(paid_usdc) OVER (PARTITION BY wallet_address ORDER BY week_start))::DECIMAL(30, 6)
            AS running_usdc
    FROM calendar
    LEFT JOIN paid USING (wallet_address, week_start)
), placed AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY running_usdc DESC) AS place FROM weeks
)
SELECT *, lag(place) OVER (PARTITION BY wallet_address ORDER BY week_start) - place AS places_gained
FROM placed
