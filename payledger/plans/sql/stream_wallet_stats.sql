-- The stream ends with the figures of the batch query.
SELECT * FROM wallet_stats
