-- Per wallet, the payments kept and omitted under one row per transaction.
WITH decided AS (
    SELECT *, row_number() OVER (
        PARTITION BY tx_hash, block_number ORDER BY provider_entry_namehash, seq
    ) = 1 AS kept
    FROM verified_payments
)
SELECT to_address AS wallet_address,
    count(*) FILTER (kept) AS kept_count,
    coalesce(sum(value_usdc) FILTER (kept), 0)::DECIMAL(30, 6) AS kept_usdc,
    count(*) FILTER (NOT kept) AS omitted_count,
    (sum(value_usdc) FILTER (NOT kept))::DECIMAL(30, 6) AS omitted_usdc
FROM decided
GROUP BY ALL
HAVING omitted_count > 0
