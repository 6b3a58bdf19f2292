-- The providers of every namespace beneath 'hub'.
SELECT DISTINCT n.label AS namespace,
    e.namehash AS provider_entry_namehash,
    e.full_name AS provider_entry_name,
    lower(w.interpreted_data) AS wallet_address,
    i.interpreted_data AS provider_id
FROM hub_namespaces n
JOIN entries e ON e.parent_hash = n.namehash
JOIN notes w ON w.entry_hash = e.namehash AND w.label = '~wallet'
JOIN notes i ON i.entry_hash = e.namehash AND i.label = '~provider-id'
WHERE length(w.interpreted_data) <= 42 AND i.interpreted_data IS NOT NULL
