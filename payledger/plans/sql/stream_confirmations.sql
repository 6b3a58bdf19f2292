-- The first answer that confirms each transfer, by comparing it with all answers.
WITH heads AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, poll_id) AS position FROM chain_heads
), confirmed AS (
    SELECT seq, min(position) AS position
    FROM tracked_transfers
    JOIN heads ON fetched_at >= landed_at AND height >= block_number + 10
    GROUP BY seq
)
SELECT seq, tx_hash, block_number, poll_id, fetched_at AS confirmed_at, height AS head_block
FROM tracked_transfers
JOIN confirmed USING (seq)
JOIN heads USING (position)
