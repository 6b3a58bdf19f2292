-- The streaks of runs without a success.
WITH decided AS (
    SELECT *, finished_at IS NOT NULL AND error_message IS NULL AS succeeded,
        row_number() OVER in_order AS position, lead(finished_at) OVER in_order AS next_finish
    FROM run_log
    WINDOW in_order AS (ORDER BY started_at, run_id)
), unsuccessful AS (
    SELECT *, position - row_number() OVER (ORDER BY position) AS streak
    FROM decided
    WHERE NOT succeeded
)
SELECT first(run_id ORDER BY position) AS first_run_id, min(started_at) AS started_at,
    count(finished_at) AS failed_runs, count(*) - count(finished_at) AS killed_runs,
    first(error_message ORDER BY position) FILTER (finished_at IS NOT NULL) AS first_error,
    last(next_finish ORDER BY position) AS recovered_at
FROM unsuccessful
GROUP BY streak
