-- The entry that each label directly beneath 'hub' resolves to.
SELECT label, min(namehash) AS namehash
FROM entries
WHERE parent_hash = (
    SELECT min(namehash) FROM entries WHERE label = 'hub' AND parent_hash = '0x' || repeat('0', 64)
)
GROUP BY label
