-- The paid providers after the repair, ranked.
SELECT provider_entry_namehash, provider_entry_name, lower(wallet_address) AS wallet_address,
    transaction_count, total_usdc_received, unique_sender_count,
    row_number() OVER (
        ORDER BY total_usdc_received DESC NULLS LAST, provider_entry_name, provider_entry_namehash
    ) AS place
FROM refresh_leaderboard
WHERE transaction_count > 0
