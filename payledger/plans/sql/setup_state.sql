-- The state of three stores after the setup.
WITH furthest AS (SELECT * FROM global_state ORDER BY last_processed_block DESC LIMIT 1)
SELECT store_name,
    (SELECT count(*) FROM leaderboard WHERE store_name <> 'empty') AS provider_count,
    (SELECT count(*) FROM ledger WHERE store_name <> 'empty') AS ledger_rows,
    coalesce(last_processed_block, 0) AS cursor_block,
    if(last_processed_block IS NULL, TIMESTAMP '2025-05-01', updated_at) AS cursor_updated_at
FROM (VALUES ('empty'), ('no_cursor'), ('complete')) stores (store_name)
LEFT JOIN furthest ON store_name = 'complete'
