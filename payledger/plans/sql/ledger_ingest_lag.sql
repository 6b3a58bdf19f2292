-- Per day, how long payments took to reach the ledger.
WITH days AS (
    SELECT block_time::DATE AS payment_date, count(*) AS n,
        list_sort(list(floor((epoch_us(created_at) - epoch_us(block_time)) / 1000000)::BIGINT))
            AS lags
    FROM ledger
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT payment_date, n AS payment_count, lags[(n + 1) // 2] AS median_lag_seconds,
    lags[(95 * n + 99) // 100] AS p95_lag_seconds, lags[n] AS max_lag_seconds,
    len([seconds FOR seconds IN lags IF seconds > 620]) AS overdue_count
FROM days
