-- Each provider with its least wallet and least id.
SELECT DISTINCT ON (provider_entry_namehash) *
FROM discover_providers
ORDER BY provider_entry_namehash, wallet_address, provider_id
