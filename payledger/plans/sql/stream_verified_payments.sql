-- Each verified payment once, with the time at which it landed.
SELECT p.* EXCLUDE (provider_entry_namehash), landed_at
FROM verified_payments p
JOIN tracked_transfers USING (seq)
