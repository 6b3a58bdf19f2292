-- The regression line through each wallet's daily revenue, with every unpaid day spelled out.
WITH spans AS (
    SELECT wallet_address, min(payment_date) AS first_day FROM wallet_daily_revenue GROUP BY ALL
), calendar AS (
    SELECT *,
        unnest(generate_series(0, (SELECT max(block_time)::DATE FROM ledger) - first_day)) AS x
    FROM spans
), points AS (
    SELECT c.wallet_address, x, coalesce(total_usdc, 0) AS y
    FROM calendar c
    LEFT JOIN wallet_daily_revenue d
        ON d.wallet_address = c.wallet_address AND d.payment_date = first_day + x::INTEGER
)
SELECT wallet_address, count(*) AS day_count, regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept, CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY ALL
HAVING count(*) >= 14
