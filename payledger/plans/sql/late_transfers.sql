-- The transfers whose block was already safe when they landed.
WITH peaks AS (
    SELECT DISTINCT fetched_at, max(height) OVER (ORDER BY fetched_at) AS known_head
    FROM chain_heads
)
SELECT seq, tx_hash, block_number, landed_at, known_head,
    known_head - block_number + 1 AS needed_buffer
FROM tracked_transfers
ASOF JOIN peaks ON landed_at > fetched_at
WHERE block_number <= known_head - 10
