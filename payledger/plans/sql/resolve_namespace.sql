-- The provider namespace and its number of direct children.
SELECT 'grid.hub' AS namespace, namehash,
    (SELECT count(*) FROM entries WHERE parent_hash = n.namehash) AS child_count
FROM hub_namespaces n
WHERE label = 'grid'
