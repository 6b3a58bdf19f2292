-- The addresses that a wallet's funds can reach, by listing every transfer that ends a trail.
WITH RECURSIVE moves AS (
    SELECT DISTINCT from_address, to_address, block_number
    FROM tracked_transfers
    WHERE value_usdc > 0
), trail_ends AS (
    SELECT * FROM moves WHERE from_address = '0x047bdb201fa199858243131e8589ba35013abc5e'
    UNION
    SELECT m.*
    FROM trail_ends t
    JOIN moves m ON m.from_address = t.to_address AND m.block_number > t.block_number
)
SELECT to_address AS address, min(block_number) AS first_block,
    first(from_address ORDER BY block_number, from_address) AS via_address
FROM trail_ends
WHERE to_address <> '0x047bdb201fa199858243131e8589ba35013abc5e'
GROUP BY ALL
