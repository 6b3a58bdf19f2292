-- The five figures of every paid wallet.
SELECT lower(to_address) AS wallet_address,
    CAST(sum(value_usdc) AS DECIMAL(30, 6)) AS total_usdc_received,
    count(*) AS transaction_count,
    count(DISTINCT lower(from_address)) AS unique_sender_count,
    min(block_time) AS first_transaction_at,
    max(block_time) AS last_transaction_at
FROM ledger
GROUP BY ALL
