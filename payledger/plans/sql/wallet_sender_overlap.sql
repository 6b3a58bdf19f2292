-- The pairs of wallets with at least three common senders, by comparing all pairs.
WITH links AS (
    SELECT wallet_address, from_address, count(*) OVER (PARTITION BY wallet_address) AS senders
    FROM sender_wallet_totals
)
SELECT a.wallet_address AS wallet_a, b.wallet_address AS wallet_b, count(*) AS shared_senders,
    a.senders AS senders_a, b.senders AS senders_b,
    count(*) / (a.senders + b.senders - count(*)) AS jaccard
FROM links a
JOIN links b ON a.from_address = b.from_address AND a.wallet_address < b.wallet_address
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 3
