-- The leaderboard after one run. An idle run neither seeds nor refreshes.
WITH figures AS (
    SELECT lower(to_address) AS wallet, CAST(sum(value_usdc) AS DECIMAL(30, 6)) AS total,
        count(*) AS payments, count(DISTINCT lower(from_address)) AS senders,
        min(block_time) AS first_at, max(block_time) AS last_at
    FROM (SELECT * FROM ledger UNION ALL SELECT * FROM append_ledger)
    WHERE NOT (SELECT up_to_date FROM next_block_range)
    GROUP BY ALL
)
SELECT provider_entry_namehash, provider_entry_name, provider_id, wallet_address,
    coalesce(total, total_usdc_received) AS total_usdc_received,
    coalesce(payments, transaction_count) AS transaction_count,
    coalesce(senders, unique_sender_count) AS unique_sender_count,
    coalesce(first_at, first_transaction_at) AS first_transaction_at,
    coalesce(last_at, last_transaction_at) AS last_transaction_at,
    created_at,
    if(wallet IS NULL, updated_at, TIMESTAMP '2025-05-01') AS updated_at
FROM seed_leaderboard
LEFT JOIN figures ON wallet = lower(wallet_address)
WHERE NOT (SELECT up_to_date FROM next_block_range)
    OR provider_entry_namehash IN (SELECT provider_entry_namehash FROM leaderboard)
