-- The state after each of five marked deliveries.
WITH marks AS (
    SELECT delivery_no, cursor_block AS first_cursor,
        greatest(cursor_block, least(cursor_block + 300000 * delivery_no, head_block) - 10)
            AS reached
    FROM next_block_range, (VALUES (1), (2), (3), (4), (5)) deliveries (delivery_no)
), runs AS (
    SELECT *, coalesce(lag(reached) OVER (ORDER BY delivery_no), first_cursor) AS started
    FROM marks
), delivered AS (
    SELECT p.*, 1 + (landed_at >= '2025-04-08')::INT + (landed_at >= '2025-04-15')::INT
        + (landed_at >= '2025-04-22')::INT AS came_with
    FROM verified_payments p
    JOIN tracked_transfers USING (seq)
), booked AS (
    SELECT delivery_no AS booked_by, tx_hash, to_address, value_usdc
    FROM delivered
    JOIN runs ON came_with <= delivery_no AND block_number > started AND block_number <= reached
    WHERE tx_hash NOT IN (SELECT tx_hash FROM ledger)
    QUALIFY row_number() OVER (
        PARTITION BY tx_hash ORDER BY block_number, provider_entry_namehash, seq
    ) = 1
), stored AS (
    SELECT * FROM booked
    UNION ALL
    SELECT 0, tx_hash, lower(to_address), value_usdc FROM ledger
), received AS (
    SELECT delivery_no, to_address, sum(value_usdc) AS total
    FROM runs
    JOIN stored ON booked_by <= delivery_no
    WHERE reached > first_cursor
    GROUP BY ALL
), boards AS (
    SELECT runs.delivery_no, sum(coalesce(total, total_usdc_received)) AS board_sum
    FROM runs
    CROSS JOIN seed_leaderboard
    LEFT JOIN received r ON r.delivery_no = runs.delivery_no AND to_address = lower(wallet_address)
    GROUP BY ALL
)
SELECT delivery_no, reached AS cursor_block,
    (SELECT count(*) FROM booked WHERE booked_by = delivery_no) AS inserted_rows,
    (
        SELECT count(*)
        FROM delivered
        LEFT JOIN stored USING (tx_hash)
        WHERE came_with = delivery_no AND block_number <= started
            AND coalesce(booked_by >= delivery_no, true)
    ) AS late_rows,
    (SELECT count(*) FROM delivered WHERE came_with <= delivery_no AND block_number > reached)
        AS pending_rows,
    coalesce(board_sum, 0)::DECIMAL(30, 6) AS board_total
FROM runs
LEFT JOIN boards USING (delivery_no)
