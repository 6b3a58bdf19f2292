-- The revenue that shared wallets make the leaderboard show too often.
SELECT lower(b.wallet_address) AS wallet_address, count(*) AS provider_count,
    min(provider_entry_name) AS first_provider,
    coalesce(any_value(s.transaction_count), 0) AS payment_count,
    coalesce(any_value(s.total_usdc_received), 0) AS ledger_usdc,
    (ledger_usdc * (provider_count - 1))::DECIMAL(30, 6) AS overcount_usdc
FROM leaderboard b
LEFT JOIN wallet_stats s ON s.wallet_address = lower(b.wallet_address)
GROUP BY 1
HAVING count(*) > 1
