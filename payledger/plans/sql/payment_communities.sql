-- Communities, by spreading each address to all greater addresses that it is connected to.
WITH RECURSIVE links AS (
    SELECT from_address AS a, wallet_address AS b FROM sender_wallet_totals
    UNION
    SELECT wallet_address, from_address FROM sender_wallet_totals
), spread AS (
    SELECT DISTINCT a AS address, a AS origin FROM links
    UNION
    SELECT b, origin FROM spread JOIN links ON a = address AND b > origin
), members AS (
    SELECT address, min(origin) AS community_id FROM spread GROUP BY ALL
), communities AS (
    SELECT community_id, count(DISTINCT address) AS community_size,
        sum(value_usdc)::DECIMAL(30, 6) AS community_usdc
    FROM members
    LEFT JOIN lower_case_ledger ON from_address = address
    GROUP BY ALL
)
SELECT * FROM members JOIN communities USING (community_id)
