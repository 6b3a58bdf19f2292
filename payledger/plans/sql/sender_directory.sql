-- The accounts that may pay providers.
SELECT lower(tba) AS address, max(full_name) AS from_name
FROM entries
WHERE tba IS NOT NULL AND starts_with(full_name, 'grid-wallet.')
GROUP BY ALL
