-- The distinct wallets of the providers.
SELECT DISTINCT wallet_address FROM discover_providers
