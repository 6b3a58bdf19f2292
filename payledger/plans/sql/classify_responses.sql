-- The outcome of each answer and its number of transfers.
SELECT response_id, wallet, from_block, to_block, attempt, outcome,
    if(outcome = 'ok', coalesce(json_array_length(document, '$.result'), 0), 0)::BIGINT
        AS transfer_count
FROM answer_outcomes
