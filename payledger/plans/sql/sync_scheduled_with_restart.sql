-- The state after each of five runs, which is that of one run up to the same cursor.
WITH heads AS (
    SELECT run_no, cursor_block AS first_cursor, cursor_block + distance AS head_block
    FROM stored_cursor,
        (VALUES (1, 300000), (2, 300000), (3, 800000), (4, 700000), (5, 1200000))
            drill (run_no, distance)
), runs AS (
    SELECT *,
        greatest(first_cursor, max(head_block - 10) OVER (
            ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS cursor_before,
        greatest(first_cursor, max(head_block - 10) OVER (ORDER BY run_no)) AS cursor_block
    FROM heads
), booked AS (
    SELECT block_number, value_usdc
    FROM verified_payments
    WHERE block_number > (SELECT cursor_block FROM stored_cursor)
        AND tx_hash NOT IN (SELECT tx_hash FROM ledger)
    QUALIFY row_number() OVER (
        PARTITION BY tx_hash ORDER BY block_number, provider_entry_namehash, seq
    ) = 1
)
SELECT run_no, head_block, cursor_before >= head_block - 10 AS up_to_date,
    count(*) FILTER (block_number > cursor_before) AS inserted_rows,
    cursor_block,
    (SELECT count(*) FROM ledger) + count(block_number) AS ledger_rows,
    CAST((SELECT coalesce(sum(l.value_usdc), 0) FROM ledger l) + coalesce(sum(value_usdc), 0)
        AS DECIMAL(30, 6)) AS ledger_total,
    (SELECT count(*) FROM seed_leaderboard) AS leaderboard_rows
FROM runs
LEFT JOIN booked ON block_number <= cursor_block
GROUP BY run_no, head_block, cursor_before, cursor_block
