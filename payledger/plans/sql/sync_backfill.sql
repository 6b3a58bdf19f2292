-- The ranked leaderboard after a first run from block 1.
WITH booked AS (
    SELECT p.*
    FROM verified_payments p
    JOIN next_block_range ON block_number BETWEEN 1 AND safe_height
    QUALIFY row_number() OVER (
        PARTITION BY tx_hash ORDER BY block_number, provider_entry_namehash, seq
    ) = 1
), board AS (
    SELECT p.provider_entry_namehash, p.provider_entry_name, provider_id, wallet_address,
        CAST(coalesce(sum(value_usdc), 0) AS DECIMAL(30, 6)) AS total_usdc_received,
        count(seq) AS transaction_count,
        count(DISTINCT from_address) AS unique_sender_count,
        min(block_time) AS first_transaction_at,
        max(block_time) AS last_transaction_at
    FROM provider_identities p
    LEFT JOIN booked ON to_address = wallet_address
    WHERE (SELECT safe_height FROM next_block_range) >= 1
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    ORDER BY total_usdc_received DESC, provider_entry_name, provider_entry_namehash
) AS place
FROM board
