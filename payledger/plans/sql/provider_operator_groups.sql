-- Operators, by listing every provider that each provider is connected to.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.provider_entry_namehash AS a, b.provider_entry_namehash AS b
    FROM discover_providers a
    JOIN discover_providers b
        ON nullif(a.wallet_address, '') = b.wallet_address
        OR nullif(a.provider_id, '') = b.provider_id
), connected AS (
    SELECT provider_entry_namehash, provider_entry_namehash AS other FROM provider_identities
    UNION
    SELECT provider_entry_namehash, b FROM connected JOIN links ON a = other
), members AS (
    SELECT provider_entry_namehash, min(other) AS group_id, count(*) AS group_size
    FROM connected
    GROUP BY ALL
), wallets AS (
    SELECT DISTINCT group_id, wallet_address
    FROM members
    JOIN discover_providers USING (provider_entry_namehash)
)
SELECT members.*, coalesce(sum(total_usdc_received), 0)::DECIMAL(30, 6) AS group_usdc
FROM members
JOIN wallets USING (group_id)
LEFT JOIN wallet_stats USING (wallet_address)
GROUP BY ALL
