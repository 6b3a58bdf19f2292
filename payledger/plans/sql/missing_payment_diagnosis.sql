-- Why each transfer is or is not booked by the next run.
SELECT seq, raw.tx_hash,
    CASE
        WHEN reject_reason IS NOT NULL THEN 'malformed'
        WHEN NOT tracked THEN 'other_token'
        WHEN to_address NOT IN (SELECT wallet_address FROM provider_wallets) THEN 'not_to_provider'
        WHEN from_address NOT IN (SELECT address FROM sender_directory) THEN 'unknown_sender'
        WHEN raw.tx_hash IN (SELECT tx_hash FROM ledger) THEN 'hash_stored'
        WHEN block_number <= (SELECT cursor_block FROM next_block_range) THEN 'behind_cursor'
        WHEN block_number > (SELECT safe_height FROM next_block_range) THEN 'unconfirmed'
        WHEN seq NOT IN (SELECT seq FROM due_payments) THEN 'hash_taken'
        ELSE 'due'
    END AS verdict
FROM validate_transfers
JOIN (SELECT DISTINCT seq, tx_hash FROM transfers) raw USING (seq)
