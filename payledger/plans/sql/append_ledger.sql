-- The rows that the next run adds to the ledger.
SELECT * EXCLUDE (seq, provider_entry_namehash),
    TIMESTAMP '2025-05-01' AS created_at, TIMESTAMP '2025-05-01' AS updated_at
FROM due_payments
