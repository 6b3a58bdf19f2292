-- The stored address spellings that are not in lower case.
SELECT column_name, lower(spelling) AS address, spelling, count(*) AS row_count
FROM (
    SELECT 'from_address' AS column_name, from_address AS spelling FROM ledger
    UNION ALL SELECT 'to_address', to_address FROM ledger
    UNION ALL SELECT 'wallet_address', wallet_address FROM leaderboard
)
WHERE spelling <> lower(spelling)
GROUP BY ALL
