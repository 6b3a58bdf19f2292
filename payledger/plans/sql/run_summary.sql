-- What the next run would do.
SELECT from_block, to_block,
    (SELECT count(*) FROM discover_providers WHERE NOT up_to_date) AS provider_rows,
    (SELECT count(*) FROM sender_directory WHERE NOT up_to_date) AS sender_count,
    (SELECT count(*) FROM verified_payments WHERE block_number BETWEEN from_block AND to_block)
        AS candidate_rows,
    (SELECT count(*) FROM append_ledger) AS inserted_rows,
    (SELECT coalesce(sum(value_usdc), 0)::DECIMAL(30, 6) FROM append_ledger) AS inserted_usdc,
    (
        SELECT count(*)
        FROM provider_identities
        ANTI JOIN leaderboard USING (provider_entry_namehash)
        WHERE NOT up_to_date
    ) AS seeded_providers,
    (
        SELECT count(*)
        FROM seed_leaderboard
        WHERE NOT up_to_date AND lower(wallet_address) IN (
            SELECT lower(to_address) FROM ledger UNION SELECT to_address FROM append_ledger
        )
    ) AS refreshed_providers
FROM next_block_range
