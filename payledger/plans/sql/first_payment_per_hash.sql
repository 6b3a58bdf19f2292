-- The payment that a ledger keeps for each hash.
SELECT * EXCLUDE (provider_entry_namehash)
FROM verified_payments
QUALIFY row_number() OVER (
    PARTITION BY tx_hash ORDER BY block_number, provider_entry_namehash, seq
) = 1
