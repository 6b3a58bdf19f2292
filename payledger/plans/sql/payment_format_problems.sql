-- The stricter checks that each verified payment fails.
SELECT seq, tx_hash, problem
FROM verified_payments,
    LATERAL (VALUES
        ('hash_format', NOT regexp_full_match(lower(tx_hash), '0x[0-9a-f]{64}')),
        ('hash_case', tx_hash <> lower(tx_hash)),
        ('sender_format', NOT regexp_full_match(from_address, '0x[0-9a-f]{40}')),
        ('wallet_format', NOT regexp_full_match(to_address, '0x[0-9a-f]{40}')),
        ('zero_amount', value_usdc = 0),
        ('no_gas', gas_used IS NULL)
    ) checks (problem, fails)
WHERE fails
