-- Payments from senders that the wallet reaches through one to three relays.
WITH RECURSIVE links AS (
    SELECT DISTINCT from_address AS a, to_address AS b
    FROM tracked_transfers
    WHERE value_usdc > 0 AND from_address <> to_address
), relays AS (
    SELECT a
    FROM links
    WHERE a NOT IN (SELECT wallet_address FROM provider_wallets)
        AND a NOT IN (SELECT address FROM sender_directory)
    GROUP BY a
    HAVING count(*) <= 20
), chains AS (
    SELECT wallet_address, b AS holder, 0 AS relays_passed
    FROM provider_wallets
    JOIN links ON a = wallet_address
    UNION
    SELECT wallet_address, b, relays_passed + 1
    FROM chains
    JOIN links ON a = holder
    WHERE relays_passed < 3 AND holder IN (SELECT a FROM relays)
), funded AS (
    SELECT wallet_address, holder, min(relays_passed) AS relay_count
    FROM chains
    WHERE relays_passed > 0
    GROUP BY ALL
)
SELECT wallet_address, from_address, relay_count, count(*) AS payment_count,
    sum(value_usdc)::DECIMAL(30, 6) AS total_usdc
FROM funded
JOIN verified_payments ON to_address = wallet_address AND from_address = holder
GROUP BY ALL
