-- The addresses that receive at least one in 200 raw rows, counted exactly.
SELECT lower(to_address) AS address, count(*) AS row_estimate,
    (SELECT count(to_address) FROM transfers) AS total_rows
FROM transfers
WHERE to_address IS NOT NULL
GROUP BY 1
HAVING 200 * count(*) >= (SELECT count(to_address) FROM transfers)
