-- The providers whose listed identity is not that of the registry.
SELECT provider_entry_namehash,
    CASE
        WHEN b.wallet_address IS NULL THEN 'unlisted'
        WHEN c.wallet_address IS NULL THEN 'not_provider'
        WHEN lower(b.wallet_address) NOT IN (
            SELECT p.wallet_address
            FROM discover_providers p
            WHERE p.provider_entry_namehash = b.provider_entry_namehash
        ) THEN 'wallet_changed'
        WHEN b.provider_id NOT IN (
            SELECT p.provider_id
            FROM discover_providers p
            WHERE p.provider_entry_namehash = b.provider_entry_namehash
        ) THEN 'id_changed'
    END AS finding,
    lower(b.wallet_address) AS stored_wallet, b.provider_id AS stored_id,
    c.wallet_address AS current_wallet, c.provider_id AS current_id
FROM leaderboard b
FULL JOIN provider_identities c USING (provider_entry_namehash)
WHERE finding IS NOT NULL
