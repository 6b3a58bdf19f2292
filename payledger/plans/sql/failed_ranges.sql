-- The requests without any good or empty answer.
SELECT wallet, contract_address, from_block, to_block, count(*) AS answer_count,
    last(outcome ORDER BY attempt, fetched_at, response_id) AS last_outcome,
    last(fetched_at ORDER BY attempt, fetched_at, response_id) AS last_fetched_at
FROM answer_outcomes
GROUP BY ALL
HAVING NOT bool_or(outcome IN ('ok', 'empty'))
