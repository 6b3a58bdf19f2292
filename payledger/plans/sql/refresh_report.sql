-- The providers that a refresh touches.
SELECT provider_entry_namehash, provider_entry_name, s.transaction_count,
    s.total_usdc_received::DECIMAL(30, 2) AS total_usdc
FROM leaderboard b
JOIN wallet_stats s ON s.wallet_address = lower(b.wallet_address)
