-- Explorer usage per day and outcome.
SELECT fetched_at::DATE AS fetch_date, a.outcome, count(*) AS call_count,
    count(*) FILTER (a.attempt > 1) AS retry_count, count(DISTINCT a.wallet) AS wallet_count,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    sum(transfer_count)::BIGINT AS transfer_count
FROM answer_outcomes a
JOIN classify_responses USING (response_id)
GROUP BY ALL
