-- Every explorer answer once, with its outcome.
WITH parsed AS (
    SELECT DISTINCT
        * REPLACE (lower(wallet) AS wallet, lower(contract_address) AS contract_address),
        CASE WHEN json_valid(body) THEN body END AS document
    FROM transfer_responses
)
SELECT *,
    CASE
        WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
        WHEN json_type(document, '$.status') = 'VARCHAR'
            AND json_extract_string(document, '$.status') = '1' THEN 'ok'
        WHEN json_type(document, '$.message') IS DISTINCT FROM 'VARCHAR' THEN 'api_error'
        WHEN json_extract_string(document, '$.message') = 'No transactions found' THEN 'empty'
        WHEN contains(json_extract_string(document, '$.message'), 'rate limit') THEN 'rate_limited'
        ELSE 'api_error'
    END AS outcome
FROM parsed
