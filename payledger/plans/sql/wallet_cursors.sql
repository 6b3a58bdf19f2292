-- Each provider wallet's resume block and backlog.
WITH cursors AS (
    SELECT wallet_address, coalesce(max(block_number) + 1, 0) AS from_block
    FROM provider_wallets
    LEFT JOIN ledger ON lower(to_address) = wallet_address
    GROUP BY ALL
)
SELECT wallet_address, from_block, count(seq) AS backlog_count,
    coalesce(sum(value_usdc), 0)::DECIMAL(30, 6) AS backlog_usdc, max(block_number) AS last_block
FROM cursors
LEFT JOIN tracked_transfers ON to_address = wallet_address AND block_number >= from_block
GROUP BY ALL
