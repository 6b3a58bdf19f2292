-- The tracked transfers in the next run's blocks.
SELECT t.* EXCLUDE (landed_at)
FROM tracked_transfers t
JOIN next_block_range ON block_number BETWEEN from_block AND to_block
