-- The ledger with both addresses in lower case.
SELECT * REPLACE (lower(from_address) AS from_address, lower(to_address) AS to_address) FROM ledger
