-- Where the state is kept makes no difference to the leaderboard.
SELECT * FROM sync_incremental
