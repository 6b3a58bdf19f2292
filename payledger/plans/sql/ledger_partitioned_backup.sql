-- The figures that a complete backup shows for each bucket of blocks.
SELECT (block_number - (block_number % 100000 + 100000) % 100000) // 100000 AS block_bucket,
    count(*) AS row_count, sum(value_usdc)::DECIMAL(30, 6) AS total_usdc,
    min(block_number) AS first_block, max(block_number) AS last_block,
    count(*) - count(gas_used) AS null_gas_rows
FROM ledger
GROUP BY ALL
