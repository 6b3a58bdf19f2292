-- The zeroed leaderboard, with the sizes of the state.
SELECT provider_entry_namehash, provider_entry_name, provider_id, wallet_address,
    0::DECIMAL(30, 6) AS total_usdc_received, 0::BIGINT AS transaction_count,
    0::BIGINT AS unique_sender_count, NULL::TIMESTAMP AS first_transaction_at,
    NULL::TIMESTAMP AS last_transaction_at, created_at, TIMESTAMP '2025-05-01' AS updated_at,
    count(*) OVER () AS provider_count, 0::BIGINT AS ledger_rows,
    (SELECT cursor_block FROM stored_cursor) AS cursor_block
FROM leaderboard
