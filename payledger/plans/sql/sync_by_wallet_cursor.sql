-- The leaderboard rows that a run with one cursor per wallet writes.
WITH providers AS (
    SELECT *, (
        SELECT coalesce(max(block_number) + 1, 0)
        FROM ledger
        WHERE lower(to_address) = wallet_address
    ) AS from_block
    FROM namespace_providers
    WHERE namespace = 'grid-beta'
), payments AS (
    SELECT *
    FROM tracked_transfers
    JOIN providers ON wallet_address = to_address AND block_number >= from_block
    WHERE from_address IN (SELECT address FROM account_directory)
), new_ledger AS (
    SELECT lower(to_address) AS wallet, lower(from_address) AS sender, value_usdc, block_time
    FROM ledger
    UNION ALL
    SELECT to_address, from_address, value_usdc, block_time
    FROM payments
    WHERE tx_hash NOT IN (SELECT tx_hash FROM ledger)
    QUALIFY row_number() OVER (
        PARTITION BY tx_hash ORDER BY block_number, provider_entry_namehash, seq
    ) = 1
), paid AS (
    SELECT provider_entry_namehash, provider_entry_name, min(provider_id) AS provider_id,
        min(wallet_address) AS wallet_address
    FROM payments
    GROUP BY ALL
)
SELECT provider_entry_namehash,
    coalesce(b.provider_entry_name, p.provider_entry_name) AS provider_entry_name,
    coalesce(b.provider_id, p.provider_id) AS provider_id,
    coalesce(b.wallet_address, p.wallet_address) AS wallet_address,
    CAST(coalesce(sum(value_usdc), 0) AS DECIMAL(30, 6)) AS total_usdc_received,
    count(wallet) AS transaction_count,
    count(DISTINCT sender) AS unique_sender_count,
    min(block_time) AS first_transaction_at,
    max(block_time) AS last_transaction_at,
    b.wallet_address IS NULL AS inserted
FROM paid p
LEFT JOIN leaderboard b USING (provider_entry_namehash)
LEFT JOIN new_ledger ON wallet = p.wallet_address
GROUP BY ALL
