-- The leaderboard over a ledger to which the findings of the reconciliation were applied.
WITH expected AS (
    SELECT DISTINCT ON (tx_hash) p.*, finding
    FROM verified_payments p
    JOIN ledger_reconciliation USING (tx_hash)
    WHERE block_number = expected_block
        AND (finding = 'differs' OR tx_hash NOT IN (SELECT tx_hash FROM ledger))
    ORDER BY tx_hash, provider_entry_namehash, seq
), changes AS (
    SELECT tx_hash, to_address, finding FROM expected
    UNION ALL
    SELECT tx_hash, to_address, finding
    FROM lower_case_ledger
    JOIN ledger_reconciliation USING (tx_hash)
    WHERE finding = 'unexpected' AND NOT in_log
), repaired AS (
    SELECT to_address, from_address, value_usdc, block_time FROM expected
    UNION ALL
    SELECT to_address, from_address, value_usdc, block_time
    FROM lower_case_ledger
    ANTI JOIN changes USING (tx_hash)
), counts AS (
    SELECT to_address AS wallet, count(*) FILTER (finding = 'missing') AS added,
        count(*) FILTER (finding = 'differs') AS corrected,
        count(*) FILTER (finding = 'unexpected') AS removed
    FROM changes
    GROUP BY ALL
)
SELECT provider_entry_namehash, wallet_address,
    coalesce(sum(value_usdc), 0)::DECIMAL(30, 6) AS total_usdc_received,
    count(to_address) AS transaction_count, count(DISTINCT from_address) AS unique_sender_count,
    min(block_time) AS first_transaction_at, max(block_time) AS last_transaction_at,
    coalesce(added, 0) AS added_rows, coalesce(corrected, 0) AS corrected_rows,
    coalesce(removed, 0) AS removed_rows
FROM leaderboard
LEFT JOIN repaired ON to_address = lower(wallet_address)
LEFT JOIN counts ON wallet = lower(wallet_address)
GROUP BY ALL
