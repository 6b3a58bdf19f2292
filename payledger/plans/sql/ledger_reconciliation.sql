-- The hashes on which ledger and transfer log disagree.
WITH expected AS (
    SELECT *
    FROM verified_payments
    WHERE block_number BETWEEN 9000000 AND (SELECT cursor_block FROM stored_cursor)
    QUALIFY row_number() OVER (
        PARTITION BY tx_hash ORDER BY block_number, provider_entry_namehash, seq
    ) = 1
), booked AS (
    SELECT *
    FROM ledger
    WHERE block_number BETWEEN 9000000 AND (SELECT cursor_block FROM stored_cursor)
)
SELECT tx_hash,
    CASE
        WHEN s.block_number IS NULL THEN 'missing'
        WHEN e.block_number IS NULL THEN 'unexpected'
        WHEN e.block_number <> s.block_number OR e.value_usdc <> s.value_usdc
            OR e.from_address <> lower(s.from_address) OR e.to_address <> lower(s.to_address)
            THEN 'differs'
    END AS finding,
    e.block_number AS expected_block, s.block_number AS stored_block,
    e.value_usdc AS expected_usdc, s.value_usdc AS stored_usdc,
    tx_hash IN (SELECT t.tx_hash FROM transfers t WHERE t.tx_hash IS NOT NULL) AS in_log
FROM expected e
FULL JOIN booked s USING (tx_hash)
WHERE finding IS NOT NULL
