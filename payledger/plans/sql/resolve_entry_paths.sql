-- Every entry's name, by walking down from the root one level at a time.
WITH RECURSIVE paths AS (
    SELECT namehash, 1 AS depth, label AS top_label, label AS resolved_name
    FROM entries
    WHERE parent_hash = '0x' || repeat('0', 64)
    UNION ALL
    SELECT e.namehash, depth + 1, top_label, e.label || '.' || resolved_name
    FROM paths p
    JOIN entries e ON e.parent_hash = p.namehash AND e.parent_hash <> '0x' || repeat('0', 64)
)
SELECT namehash, depth, top_label, resolved_name, resolved_name = full_name AS name_matches
FROM entries
LEFT JOIN paths USING (namehash)
