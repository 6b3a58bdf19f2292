-- The state after a load, a repair, a failed run, two good runs and the migration.
WITH stages AS (
    SELECT range::INT AS stage_no FROM range(6)
), ledgers AS (
    SELECT stage_no, l.* FROM stages JOIN ledger l ON stage_no = 0
    UNION ALL
    SELECT stage_no, l.* FROM stages JOIN lower_case_ledger l ON stage_no BETWEEN 1 AND 4
    UNION ALL
    SELECT stage_no, l.* FROM stages JOIN append_ledger l ON stage_no IN (3, 4)
), boards AS (
    SELECT stage_no, b.* FROM stages JOIN leaderboard b ON stage_no = 0
    UNION ALL BY NAME
    SELECT stage_no, b.* FROM stages JOIN refresh_leaderboard b ON stage_no IN (1, 2)
    UNION ALL BY NAME
    SELECT stage_no, b.* FROM stages JOIN sync_incremental b ON stage_no IN (3, 4)
    UNION ALL BY NAME
    SELECT 5 AS stage_no, provider_entry_name, 0 AS total_usdc_received FROM sync_incremental
), ledger_figures AS (
    SELECT stage_no, count(tx_hash) AS ledger_rows,
        count(*) FILTER (lower(from_address) <> from_address OR lower(to_address) <> to_address)
            AS mixed_case_rows,
        first(tx_hash ORDER BY block_time DESC, tx_hash) AS newest_tx_hash
    FROM stages
    LEFT JOIN ledgers USING (stage_no)
    GROUP BY ALL
), board_figures AS (
    SELECT stage_no, coalesce(sum(total_usdc_received), 0)::DECIMAL(30, 6) AS board_total,
        count(provider_entry_name) AS provider_count,
        first(provider_entry_name ORDER BY total_usdc_received DESC NULLS LAST, provider_entry_name)
            AS top_provider,
        count(*) FILTER (last_transaction_at < TIMESTAMP '2025-04-30' + to_minutes(10 * stage_no))
            AS stale_count
    FROM stages
    LEFT JOIN boards USING (stage_no)
    GROUP BY ALL
)
SELECT stage_no, ledger_rows, mixed_case_rows,
    (SELECT if(stage_no < 3, n.cursor_block, next_cursor) FROM next_block_range n) AS cursor_block,
    board_total,
    total_runs + greatest(stage_no - 1, 0) AS total_runs,
    successful_runs + greatest(stage_no - 2, 0) AS successful_runs,
    failed_runs + (stage_no >= 2)::INT AS failed_runs,
    CASE WHEN stage_no < 2 THEN last_error WHEN stage_no = 2 THEN 'connection lost' END
        AS last_error,
    newest_tx_hash, provider_count, top_provider, stale_count
FROM ledger_figures
JOIN board_figures USING (stage_no)
LEFT JOIN run_health ON stage_no < 5
