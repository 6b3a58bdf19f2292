-- A gap starts at the span's start or just after a covered range, and ends before the next one.
WITH asked AS (
    SELECT *
    FROM answer_outcomes
    WHERE contract_address = '0xf3b201a234cd75a8eba6e35cecacc4bc55b64d54' AND from_block <= to_block
), covered AS (
    SELECT wallet, from_block, to_block FROM asked WHERE outcome IN ('ok', 'empty')
), starts AS (
    SELECT wallet, (SELECT min(from_block) FROM asked) AS gap_from FROM asked
    UNION
    SELECT wallet, to_block + 1 FROM covered WHERE to_block < (SELECT max(to_block) FROM asked)
), gaps AS (
    SELECT wallet, gap_from, coalesce(
        (SELECT min(from_block) - 1 FROM covered WHERE wallet = s.wallet AND from_block > gap_from),
        (SELECT max(to_block) FROM asked)
    ) AS gap_to
    FROM starts s
    WHERE NOT EXISTS (
        SELECT 1 FROM covered WHERE wallet = s.wallet AND gap_from BETWEEN from_block AND to_block
    )
)
SELECT *, gap_to - gap_from + 1 AS block_count FROM gaps
