-- The incoming payments from registered senders.
SELECT seq, tx_hash, block_number, block_time, from_address, from_name, to_address, to_provider_id,
    provider_entry_name, value_usdc, gas_used, provider_entry_namehash
FROM incoming_payments
JOIN sender_directory ON address = from_address
