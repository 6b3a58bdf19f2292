-- The rows that a replay of the failed ranges adds to the ledger.
SELECT * EXCLUDE (seq, provider_entry_namehash),
    TIMESTAMP '2025-05-01' AS created_at, TIMESTAMP '2025-05-01' AS updated_at
FROM verified_payments
WHERE block_number <= (SELECT cursor_block FROM stored_cursor)
    AND tx_hash NOT IN (SELECT tx_hash FROM ledger)
    AND EXISTS (
        SELECT 1
        FROM failed_ranges
        WHERE contract_address = '0xf3b201a234cd75a8eba6e35cecacc4bc55b64d54'
            AND wallet = to_address AND block_number BETWEEN from_block AND to_block
    )
QUALIFY row_number() OVER (
    PARTITION BY tx_hash ORDER BY block_number, provider_entry_namehash, seq
) = 1
