-- What each provider wallet takes in and pays out per day.
WITH sides AS (
    SELECT to_address AS wallet_address, block_time, value_usdc AS received, 0 AS sent
    FROM tracked_transfers
    UNION ALL
    SELECT from_address, block_time, 0, value_usdc FROM tracked_transfers
), days AS (
    SELECT wallet_address, block_time::DATE AS flow_date, sum(received)::DECIMAL(30, 6) AS in_usdc,
        sum(sent)::DECIMAL(30, 6) AS out_usdc, sum(received - sent)::DECIMAL(30, 6) AS net_usdc
    FROM sides
    JOIN provider_wallets USING (wallet_address)
    GROUP BY ALL
)
SELECT *, (sum(net_usdc) OVER (PARTITION BY wallet_address ORDER BY flow_date))::DECIMAL(30, 6)
    AS running_net_usdc
FROM days
