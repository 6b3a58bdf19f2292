-- Spending per subtree, by listing all ancestors of every paying entry.
WITH RECURSIVE credited AS (
    SELECT address, namehash AS owner, namehash
    FROM account_directory
    WHERE address IN (SELECT from_address FROM lower_case_ledger)
    UNION
    SELECT address, owner, parent_hash
    FROM credited
    JOIN entries USING (namehash)
    WHERE parent_hash <> '0x' || repeat('0', 64)
)
SELECT namehash, full_name, count(*) AS payment_count,
    sum(value_usdc)::DECIMAL(30, 6) AS total_usdc, count(DISTINCT address) AS sender_count,
    sum(if(owner = namehash, value_usdc, 0))::DECIMAL(30, 6) AS own_usdc
FROM credited
JOIN entries USING (namehash)
JOIN lower_case_ledger ON from_address = address
GROUP BY ALL
