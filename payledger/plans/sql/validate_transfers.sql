-- Every transfer once, typed or with the reason for which it is rejected.
WITH decided AS (
    SELECT DISTINCT *,
        CASE
            WHEN tx_hash IS NULL OR length(tx_hash) > 66 THEN 'hash'
            WHEN from_address IS NULL OR length(from_address) > 42
                OR to_address IS NULL OR length(to_address) > 42 THEN 'address'
            WHEN regexp_full_match(block_number, '[0-9]{1,18}') IS NOT TRUE THEN 'block'
            WHEN regexp_full_match(time_stamp, '[0-9]{1,10}') IS NOT TRUE THEN 'time'
            WHEN regexp_full_match(raw_value, '[0-9]{1,20}') IS NOT TRUE THEN 'amount'
        END AS reject_reason
    FROM transfers
)
SELECT seq, reject_reason,
    lower(contract_address) IS NOT DISTINCT FROM '0xf3b201a234cd75a8eba6e35cecacc4bc55b64d54'
        AS tracked,
    tx_hash,
    TRY_CAST(block_number AS BIGINT) AS block_number,
    try(make_timestamp(CAST(time_stamp AS BIGINT) * 1000000)) AS block_time,
    lower(from_address) AS from_address,
    lower(to_address) AS to_address,
    CAST(TRY_CAST(raw_value AS DECIMAL(20, 0)) * 0.000001 AS DECIMAL(20, 6)) AS value_usdc,
    CASE WHEN regexp_full_match(gas_used, '[0-9]{1,18}') THEN CAST(gas_used AS BIGINT) END
        AS gas_used
FROM decided
WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT seq, reject_reason, false AS tracked
FROM decided
WHERE reject_reason IS NOT NULL
