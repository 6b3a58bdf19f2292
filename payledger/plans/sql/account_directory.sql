-- One entry for every bound account.
SELECT lower(tba) AS address, full_name, namehash,
    count(*) OVER (PARTITION BY lower(tba)) AS entry_count
FROM entries
WHERE tba IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(tba) ORDER BY full_name DESC, namehash DESC) = 1
