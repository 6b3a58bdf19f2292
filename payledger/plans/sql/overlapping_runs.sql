-- The pairs of runs that were active together.
WITH runs AS (SELECT * FROM run_log WHERE finished_at > started_at)
SELECT a.run_id AS earlier_run_id, b.run_id AS later_run_id, b.started_at AS overlap_from,
    least(a.finished_at, b.finished_at) AS overlap_to
FROM runs a
JOIN runs b ON a.started_at < b.finished_at AND b.started_at < a.finished_at
WHERE (a.started_at, a.run_id) < (b.started_at, b.run_id)
