-- The payments after which a wallet got nothing for over a day.
SELECT wallet_address, block_time AS last_payment_at, block_time + INTERVAL 24 HOUR AS alert_at,
    lead(block_time) OVER (PARTITION BY wallet_address ORDER BY block_time) AS resumed_at
FROM (SELECT DISTINCT lower(to_address) AS wallet_address, block_time FROM ledger)
QUALIFY alert_at < coalesce(resumed_at, (SELECT max(block_time) FROM ledger))
