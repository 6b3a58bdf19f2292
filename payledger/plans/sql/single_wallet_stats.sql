-- The five figures of two named wallets, paid or not.
SELECT wallet_address,
    coalesce(total_usdc_received, 0) AS total_usdc_received,
    coalesce(transaction_count, 0) AS transaction_count,
    coalesce(unique_sender_count, 0) AS unique_sender_count,
    first_transaction_at, last_transaction_at
FROM (VALUES ('0x047bdb201fa199858243131e8589ba35013abc5e'), ('0x' || repeat('0', 40)))
    asked (wallet_address)
LEFT JOIN wallet_stats USING (wallet_address)
