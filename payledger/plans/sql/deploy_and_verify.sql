-- The first run of a deployment with another token, namespace and safety buffer.
WITH bounds AS (
    SELECT greatest(head_block - 43200, 0) AS reached FROM next_block_range
), providers AS (
    SELECT * FROM namespace_providers, bounds WHERE namespace = 'grid-beta' AND reached > 0
), candidates AS (
    SELECT t.*, min(provider_entry_namehash) AS entry
    FROM validate_transfers t
    JOIN providers ON wallet_address = to_address AND block_number BETWEEN 1 AND reached
    WHERE from_address IN (SELECT address FROM sender_directory) AND seq IN (
        SELECT seq
        FROM transfers
        WHERE lower(contract_address) = '0x58b8f1cdb30af8ea7642190cd602a613f17d720c'
    )
    GROUP BY ALL
), booked AS (
    SELECT DISTINCT ON (tx_hash) * FROM candidates ORDER BY tx_hash, block_number, entry, seq
), listed AS (
    SELECT provider_entry_namehash, provider_entry_name, min(wallet_address) AS wallet
    FROM providers
    GROUP BY ALL
), board AS (
    SELECT listed.*, coalesce(sum(value_usdc), 0)::DECIMAL(30, 6) AS total,
        count(DISTINCT from_address) AS senders, max(block_time) AS last_at
    FROM listed
    LEFT JOIN booked ON to_address = wallet
    GROUP BY ALL
), leader AS (
    SELECT * FROM board ORDER BY total DESC, provider_entry_name, provider_entry_namehash LIMIT 1
)
SELECT nullif(reached, 0) AS to_block,
    (SELECT count(*) FROM candidates) AS candidate_rows,
    (SELECT count(*) FROM booked) AS inserted_rows,
    (SELECT count(*) FROM listed) AS seeded_providers,
    reached AS cursor_block,
    (SELECT count(*) FROM booked) AS ledger_rows,
    (SELECT coalesce(sum(value_usdc), 0)::DECIMAL(30, 6) FROM booked) AS ledger_total,
    (
        SELECT count(DISTINCT tx_hash)
        FROM candidates c
        JOIN booked b USING (tx_hash)
        WHERE b.block_number < 9000000 AND c.block_number >= 9000000
    ) AS finding_count,
    (SELECT count(*) FROM board WHERE last_at < TIMESTAMP '2025-04-28') AS stale_count,
    wallet AS top_wallet, total AS top_wallet_usdc, senders AS top_wallet_senders
FROM bounds
LEFT JOIN leader ON true
