-- Each provider wallet's transfers in the next run's blocks, in both directions.
WITH sides AS (
    SELECT *, to_address AS wallet_address, from_address AS counterparty,
        if(from_address = to_address, 'self', 'in') AS direction
    FROM confirmed_transfers
    UNION ALL
    SELECT *, from_address, to_address, 'out'
    FROM confirmed_transfers
    WHERE from_address <> to_address
)
SELECT wallet_address, seq,
    row_number() OVER (PARTITION BY wallet_address ORDER BY block_number, seq) AS place,
    direction, counterparty, tx_hash, block_number, value_usdc
FROM sides
JOIN provider_wallets USING (wallet_address)
