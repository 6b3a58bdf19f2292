-- The transfers that return a stored payment within a day.
SELECT seq, t.tx_hash AS refund_tx_hash, p.tx_hash AS payment_tx_hash,
    p.to_address AS wallet_address, p.from_address AS sender_address, t.value_usdc,
    t.block_number - p.block_number AS blocks_later
FROM tracked_transfers t
JOIN lower_case_ledger p
    ON p.to_address = t.from_address AND p.from_address = t.to_address
    AND p.value_usdc = t.value_usdc AND t.block_number - p.block_number BETWEEN 1 AND 43200
WHERE t.value_usdc > 0 AND t.from_address <> t.to_address
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY p.block_number DESC, p.tx_hash) = 1
