-- The height in each usable answer to the chain height poll.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM head_responses
)
SELECT poll_id, fetched_at, TRY_CAST(json_extract_string(document, '$.result') AS BIGINT) AS height
FROM parsed
WHERE http_status BETWEEN 200 AND 299
    AND coalesce(json_type(document, '$.error'), 'NULL') = 'NULL'
    AND regexp_full_match(json_extract_string(document, '$.result'), '0x[0-9a-fA-F]{1,15}')
