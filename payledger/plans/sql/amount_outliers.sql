-- The amounts that are not positive or far above their wallet's median.
WITH wallets AS (
    SELECT lower(to_address) AS wallet_address, count(*) AS n,
        list_sort(list(value_usdc))[(count(*) + 1) // 2] AS wallet_median
    FROM ledger
    GROUP BY ALL
)
SELECT tx_hash, wallet_address, value_usdc, wallet_median,
    CASE
        WHEN value_usdc <= 0 THEN 'not_positive'
        WHEN n >= 20 AND wallet_median > 0 AND value_usdc > 100 * wallet_median::DECIMAL(30, 6)
            THEN 'too_high'
    END AS finding
FROM ledger
JOIN wallets ON wallet_address = lower(to_address)
WHERE finding IS NOT NULL
