-- The valid transfers of the tracked token, each once, with the time at which they landed.
SELECT * EXCLUDE (reject_reason, tracked)
FROM validate_transfers
JOIN (SELECT DISTINCT seq, landed_at FROM transfers) USING (seq)
WHERE tracked
