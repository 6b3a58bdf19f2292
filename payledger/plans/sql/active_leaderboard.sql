-- The providers with stored payments, ranked among themselves.
SELECT provider_entry_namehash, provider_entry_name, wallet_address, transaction_count,
    total_usdc_received, unique_sender_count,
    row_number() OVER (
        ORDER BY total_usdc_received DESC NULLS LAST, provider_entry_name, provider_entry_namehash
    ) AS place
FROM leaderboard
WHERE transaction_count > 0
