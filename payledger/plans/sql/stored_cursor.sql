-- The block up to which runs have passed.
SELECT coalesce(max(last_processed_block), 0) AS cursor_block FROM global_state
