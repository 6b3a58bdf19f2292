"""Token payment tracking on Spark: from a transfer log to a ledger and a provider leaderboard."""

from payledger.settings import Settings

__all__ = ["Settings"]
