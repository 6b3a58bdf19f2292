-- The transfers into provider wallets, each booked to one provider.
SELECT t.* EXCLUDE (landed_at), provider_id AS to_provider_id, provider_entry_name,
    provider_entry_namehash
FROM tracked_transfers t
JOIN discover_providers ON wallet_address = to_address
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY provider_entry_namehash, provider_id) = 1
