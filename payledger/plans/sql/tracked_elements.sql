-- The valid transfers of the tracked token in the good answers, typed.
SELECT response_id, element_index, wallet, tx_hash,
    TRY_CAST(e.block_number AS BIGINT) AS block_number,
    try(make_timestamp(CAST(time_stamp AS BIGINT) * 1000000)) AS block_time,
    lower(e.from_address) AS from_address,
    lower(e.to_address) AS to_address,
    CAST(TRY_CAST(raw_value AS DECIMAL(20, 0)) * 0.000001 AS DECIMAL(20, 6)) AS value_usdc,
    CASE WHEN regexp_full_match(gas_used, '[0-9]{1,18}') THEN CAST(gas_used AS BIGINT) END
        AS gas_used
FROM explode_responses e
WHERE contract_address = '0xf3b201a234cd75a8eba6e35cecacc4bc55b64d54'
    AND length(tx_hash) <= 66 AND length(e.from_address) <= 42 AND length(e.to_address) <= 42
    AND regexp_full_match(e.block_number, '[0-9]{1,18}')
    AND regexp_full_match(time_stamp, '[0-9]{1,10}')
    AND regexp_full_match(raw_value, '[0-9]{1,20}')
