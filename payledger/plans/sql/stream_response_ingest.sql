-- Each transfer in the answers once.
SELECT tx_hash, block_number, from_address, to_address, value_usdc, min(block_time) AS block_time,
    min(fetched_at) AS first_fetched_at, count(DISTINCT response_id) AS answer_count
FROM tracked_elements
JOIN answer_outcomes USING (response_id)
GROUP BY ALL
