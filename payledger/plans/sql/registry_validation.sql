-- The faults in the notes of each would-be provider.
WITH noted AS (
    SELECT e.namehash, e.full_name,
        CASE WHEN n.label = '~wallet' THEN lower(interpreted_data) END AS wallet,
        CASE WHEN n.label = '~provider-id' THEN interpreted_data END AS id
    FROM entries e
    LEFT JOIN notes n ON n.entry_hash = e.namehash
    WHERE e.parent_hash = (SELECT namehash FROM resolve_namespace)
), checked AS (
    SELECT namehash, full_name, count(wallet) = 0 AS no_wallet, count(id) = 0 AS no_id,
        count(DISTINCT wallet) > 1 AS several_wallets, count(DISTINCT id) > 1 AS several_ids,
        bool_or(NOT regexp_full_match(wallet, '0x[0-9a-f]{40}')) AS bad_wallet,
        bool_or(NOT regexp_full_match(id, '[!-~]+')) AS bad_id
    FROM noted
    GROUP BY ALL
)
SELECT namehash, problem, full_name
FROM checked
UNPIVOT (
    applies FOR problem IN (no_wallet, no_id, several_wallets, several_ids, bad_wallet, bad_id)
)
WHERE applies
