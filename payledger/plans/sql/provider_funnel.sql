-- Per provider row, the transfers fetched, incoming and verified.
SELECT provider_entry_namehash, wallet_address, provider_id, provider_entry_name,
    count(seq) AS fetched_count,
    count(seq) FILTER (direction <> 'out') AS incoming_count,
    count(address) FILTER (direction <> 'out') AS verified_count
FROM discover_providers
LEFT JOIN wallet_transfer_scan USING (wallet_address)
LEFT JOIN sender_directory ON address = counterparty
GROUP BY ALL
