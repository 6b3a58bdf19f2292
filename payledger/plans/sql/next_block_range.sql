-- The confirmed blocks of the next run.
WITH latest AS (
    SELECT height AS head_block, height - 10 AS safe_height,
        (SELECT cursor_block FROM stored_cursor) AS cursor_block
    FROM chain_heads
    ORDER BY fetched_at DESC, poll_id DESC
    LIMIT 1
)
SELECT *, cursor_block >= safe_height AS up_to_date,
    CASE WHEN cursor_block < safe_height THEN cursor_block + 1 END AS from_block,
    CASE WHEN cursor_block < safe_height THEN safe_height END AS to_block,
    greatest(cursor_block, safe_height) AS next_cursor
FROM latest
