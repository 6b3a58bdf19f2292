-- The raw transfers in the good answers.
WITH listed AS (
    SELECT *, json_extract(document, '$.result[*]') AS result
    FROM answer_outcomes
    WHERE outcome = 'ok'
), elements AS (
    SELECT response_id, wallet, contract_address, unnest(result) AS element,
        generate_subscripts(result, 1) - 1 AS element_index
    FROM listed
)
SELECT response_id, element_index::INTEGER AS element_index, wallet, contract_address,
    element ->> 'hash' AS tx_hash, element ->> 'blockNumber' AS block_number,
    element ->> 'timeStamp' AS time_stamp, element ->> 'from' AS from_address,
    element ->> 'to' AS to_address, element ->> 'value' AS raw_value,
    element ->> 'gasUsed' AS gas_used
FROM elements
