-- The leaderboard with an unpaid row for each new provider.
SELECT provider_entry_namehash, provider_entry_name, provider_id, wallet_address,
    CAST(total_usdc_received AS DECIMAL(30, 6)) AS total_usdc_received, transaction_count,
    unique_sender_count, first_transaction_at, last_transaction_at, created_at, updated_at
FROM leaderboard
UNION ALL
SELECT provider_entry_namehash, provider_entry_name, provider_id, wallet_address,
    0, 0, 0, NULL, NULL, TIMESTAMP '2025-05-01', TIMESTAMP '2025-05-01'
FROM provider_identities
ANTI JOIN leaderboard USING (provider_entry_namehash)
