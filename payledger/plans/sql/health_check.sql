-- The four health reports in one row.
SELECT total_runs, failed_runs, last_error,
    (SELECT tx_hash FROM recent_payments WHERE place = 1) AS newest_tx_hash,
    (SELECT block_time FROM recent_payments WHERE place = 1) AS newest_payment_at,
    (SELECT coalesce(sum(value_usdc), 0)::DECIMAL(30, 6) FROM recent_payments) AS recent_total,
    (SELECT count(*) FROM leaderboard_report) AS provider_count,
    (SELECT provider_entry_name FROM leaderboard_report WHERE place = 1) AS top_provider,
    (SELECT total_usdc_received FROM leaderboard_report WHERE place = 1) AS top_total,
    (SELECT count(*) FROM stale_providers) AS stale_count,
    (SELECT max(age_seconds) FROM stale_providers) AS longest_silence_seconds
FROM run_health
