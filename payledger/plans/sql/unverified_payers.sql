-- Who pays providers without being a sender.
SELECT from_address, full_name AS account_name, count(*) AS transfer_count,
    sum(value_usdc)::DECIMAL(30, 6) AS total_usdc, count(DISTINCT to_address) AS wallet_count,
    max(block_time) AS last_transfer_at
FROM incoming_payments
LEFT JOIN account_directory ON address = from_address
WHERE from_address NOT IN (SELECT address FROM sender_directory)
GROUP BY ALL
