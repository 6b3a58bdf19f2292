-- What each sender spent, when and mostly where.
SELECT from_address, first(from_name ORDER BY block_time DESC, tx_hash) AS from_name,
    count(*) AS payment_count, sum(value_usdc)::DECIMAL(30, 6) AS total_usdc,
    count(DISTINCT to_address) AS wallet_count, count(DISTINCT block_time::DATE) AS active_days,
    min(block_time) AS first_payment_at, max(block_time) AS last_payment_at,
    (
        SELECT first(wallet_address ORDER BY t.total_usdc DESC, wallet_address)
        FROM sender_wallet_totals t
        WHERE t.from_address = l.from_address
    ) AS main_wallet
FROM lower_case_ledger l
GROUP BY from_address
