-- The leaderboard rows whose figures are not those of the ledger.
SELECT provider_entry_namehash, provider_entry_name, lower(b.wallet_address) AS wallet_address,
    (b.total_usdc_received IS DISTINCT FROM coalesce(s.total_usdc_received, 0))::INTEGER
        + (b.transaction_count IS DISTINCT FROM coalesce(s.transaction_count, 0))::INTEGER
        + (b.unique_sender_count IS DISTINCT FROM coalesce(s.unique_sender_count, 0))::INTEGER
        + (b.first_transaction_at IS DISTINCT FROM s.first_transaction_at)::INTEGER
        + (b.last_transaction_at IS DISTINCT FROM s.last_transaction_at)::INTEGER AS wrong_figures,
    (coalesce(s.total_usdc_received, 0) - coalesce(b.total_usdc_received, 0))::DECIMAL(30, 6)
        AS total_gap,
    coalesce(s.transaction_count, 0) - coalesce(b.transaction_count, 0) AS count_gap,
    coalesce(s.unique_sender_count, 0) - coalesce(b.unique_sender_count, 0) AS sender_gap
FROM leaderboard b
LEFT JOIN wallet_stats s ON s.wallet_address = lower(b.wallet_address)
WHERE wrong_figures > 0
