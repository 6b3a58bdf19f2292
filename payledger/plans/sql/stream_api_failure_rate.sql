-- Calls and failures in every hour that starts on a multiple of ten minutes.
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) - to_minutes(10 * steps_back) AS window_start,
    count(*) AS call_count,
    count(*) FILTER (outcome NOT IN ('ok', 'empty')) AS failed_count,
    count(*) FILTER (outcome = 'rate_limited') AS rate_limited_count,
    call_count >= 5 AND 2 * failed_count >= call_count AS alert
FROM answer_outcomes, range(6) steps (steps_back)
GROUP BY 1
