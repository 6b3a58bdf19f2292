-- The rows that a run over the raw answers adds to the ledger.
SELECT tx_hash, block_number, block_time, from_address, from_name, to_address,
    provider_id AS to_provider_id, provider_entry_name, value_usdc, gas_used,
    TIMESTAMP '2025-05-01' AS created_at, TIMESTAMP '2025-05-01' AS updated_at
FROM tracked_elements
JOIN next_block_range ON block_number BETWEEN from_block AND to_block
JOIN discover_providers ON wallet_address = to_address
JOIN sender_directory ON address = from_address
WHERE to_address = wallet AND tx_hash NOT IN (SELECT tx_hash FROM ledger)
QUALIFY row_number() OVER (
    PARTITION BY tx_hash
    ORDER BY block_number, provider_entry_namehash, response_id, element_index, provider_id
) = 1
