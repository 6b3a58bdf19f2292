-- Each wallet's three biggest senders.
SELECT wallet_address,
    (row_number() OVER (wallet ORDER BY total_usdc DESC, from_address))::INTEGER AS place,
    from_address, payment_count, total_usdc,
    total_usdc::DOUBLE / nullif(sum(total_usdc) OVER wallet, 0)::DOUBLE AS revenue_share
FROM sender_wallet_totals
WINDOW wallet AS (PARTITION BY wallet_address)
QUALIFY place <= 3
