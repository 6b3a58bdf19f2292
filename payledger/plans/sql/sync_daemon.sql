-- Many small runs end with the leaderboard of one large run.
SELECT * EXCLUDE (created_at, updated_at) FROM sync_incremental
