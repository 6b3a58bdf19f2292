-- The payments that the next run books.
SELECT p.*
FROM verified_payments p
JOIN next_block_range ON block_number BETWEEN from_block AND to_block
WHERE tx_hash NOT IN (SELECT tx_hash FROM ledger)
QUALIFY row_number() OVER (
    PARTITION BY tx_hash ORDER BY block_number, provider_entry_namehash, seq
) = 1
