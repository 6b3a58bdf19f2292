-- The leaderboard with the figures of the stored ledger.
SELECT provider_entry_namehash, provider_entry_name, provider_id, b.wallet_address,
    coalesce(s.total_usdc_received, b.total_usdc_received) AS total_usdc_received,
    coalesce(s.transaction_count, b.transaction_count) AS transaction_count,
    coalesce(s.unique_sender_count, b.unique_sender_count) AS unique_sender_count,
    coalesce(s.first_transaction_at, b.first_transaction_at) AS first_transaction_at,
    coalesce(s.last_transaction_at, b.last_transaction_at) AS last_transaction_at,
    created_at,
    if(s.wallet_address IS NULL, updated_at, TIMESTAMP '2025-05-01') AS updated_at
FROM leaderboard b
LEFT JOIN wallet_stats s ON s.wallet_address = lower(b.wallet_address)
