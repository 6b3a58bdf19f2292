"""Revenue and sender analytics over the ledger.

Rows are aggregated by day or week before any window function runs, so window partition size is
bounded by the date range rather than by a wallet's transaction volume.
"""
