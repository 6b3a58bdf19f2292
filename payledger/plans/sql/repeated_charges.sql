-- The payments that follow an equal one within ten seconds.
SELECT tx_hash, lag(tx_hash) OVER alike AS previous_tx_hash, from_address, to_address, value_usdc,
    (epoch_us(block_time) - epoch_us(lag(block_time) OVER alike)) // 1000000 AS gap_seconds
FROM lower_case_ledger
WHERE value_usdc > 0
WINDOW alike AS (PARTITION BY from_address, to_address, value_usdc ORDER BY block_time, tx_hash)
QUALIFY block_time <= lag(block_time) OVER alike + INTERVAL 10 SECOND
