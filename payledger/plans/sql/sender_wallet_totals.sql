-- What each sender paid each wallet.
SELECT to_address AS wallet_address, from_address, count(*) AS payment_count,
    sum(value_usdc)::DECIMAL(30, 6) AS total_usdc
FROM lower_case_ledger
GROUP BY ALL
